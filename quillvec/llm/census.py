"""Find the first document in a corpus that contains each key, for high-cardinality hashed keys (``name``).

Documents are partitioned into source buckets (``home``). For each distinct key, a source bucket sends a claim with
its lowest document id to the key's bucket, which keeps the global minimum. Only winning claims get a response, so
losing claims can be dropped during partial aggregation. This limits skew: for a hot key that occurs in all n source
buckets of a large corpus, a task receives only about sqrt(n) claims.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from quillvec.llm.bundles import BUNDLE_SCHEMA, RecordBundler


def _min_doc_id_per_group(
    groups: np.ndarray, n_groups: int, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's minimum document id and whether the group spans multiple documents."""
    min_doc_ids = np.full(n_groups, np.iinfo(np.int64).max)
    is_shared = np.zeros(n_groups, bool)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    is_shared[groups[doc_ids > min_doc_ids[groups]]] = True
    return min_doc_ids, is_shared


def _resolve_claims(claims: np.ndarray) -> np.ndarray:
    groups, unique_keys = pd.factorize(claims["name"])
    min_doc_ids, is_shared = _min_doc_id_per_group(
        groups, len(unique_keys), claims["doc_id"]
    )
    is_shared[groups[claims["shared"]]] = True
    winner_indices = np.flatnonzero(claims["doc_id"] == min_doc_ids[groups])
    claims = claims.take(winner_indices)
    claims["shared"] = is_shared[groups[winner_indices]]
    return claims


class FirstOccurrenceExchange:
    """Shuffles claims and responses between ``n_buckets`` source buckets and as many key buckets on ``n_tasks`` tasks."""

    def __init__(self, n_buckets: int, n_tasks: int, max_direct: int) -> None:
        self.n_buckets, self._n_tasks = n_buckets, n_tasks
        response_fields = [("number", "<u4"), ("shared", "?")]
        claim_fields = [
            ("home", "<u4"),
            *response_fields,
            ("doc_id", "<i8"),
            ("name", "<u8"),
        ]
        self.claims, self.answers = (
            RecordBundler(fields, n_buckets, max_direct, planar=True)
            for fields in (claim_fields, response_fields)
        )

    def by_bucket(self, df: DataFrame) -> GroupedData:
        """Group rows by ``bucket``, distributing the buckets evenly across tasks."""
        return (
            df.toDF(*df.columns)
            .repartitionById(self._n_tasks, "bucket")
            .groupBy("bucket")
        )

    def decide(self, claims: DataFrame) -> DataFrame:
        """Resolve the bundled claims of all source buckets and return responses with the source as ``bucket``."""

        def resolve_bucket(bundles: pa.Table) -> pa.Table:
            winners = _resolve_claims(self.claims.unpack(bundles))
            salt = bundles["bucket"][0].as_py()
            return self.answers.pack(
                salt,
                bucket=winners["home"],
                number=winners["number"],
                shared=winners["shared"],
            )

        responses = self.by_bucket(
            self.claims.deliver(claims, _resolve_claims)
        ).applyInArrow(lambda group: resolve_bucket(group), BUNDLE_SCHEMA)
        return self.answers.deliver(responses)


class KeyOccurrences:
    """Executor-side index of the keys (``names``, in any order) that occur in one source bucket's documents.

    :param routing_hashes: a second hash of the value behind each key. It selects the key bucket, so two distinct
        values are conflated only if both their keys and their buckets collide.
    """

    def __init__(
        self,
        exchange: FirstOccurrenceExchange,
        names: np.ndarray,
        routing_hashes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> None:
        self._census, self._doc_ids = exchange, doc_ids
        self._names, self._groups = np.unique(names, return_inverse=True)
        self._buckets = np.empty(
            len(self._names), np.min_scalar_type(exchange.n_buckets)
        )
        self._buckets[self._groups] = routing_hashes % exchange.n_buckets
        # Number the claims in bucket order, so that the numbers in each bundle are sequential and compress well.
        self._numbered = np.argsort(self._buckets, kind="stable")
        self._first, self._shared = _min_doc_id_per_group(
            self._groups, len(self._names), doc_ids
        )

    def claims(self, source_bucket: int) -> pa.Table:
        """Build the claim bundles for :meth:`FirstOccurrenceExchange.decide`."""
        columns = {
            "bucket": self._buckets,
            "name": self._names,
            "doc_id": self._first,
            "shared": self._shared,
        }
        sorted_columns = {
            name: column.take(self._numbered) for name, column in columns.items()
        }
        return self._census.claims.pack(
            source_bucket,
            home=source_bucket,
            number=np.arange(len(self._names)),
            **sorted_columns,
        )

    def verdicts(self, bundles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the occurrences: the key is in an earlier document, and it is in any other document."""
        responses = self._census.answers.unpack(bundles)
        seen_earlier, is_shared = np.ones((2, len(self._names)), bool)
        winner_indices = self._numbered[responses["number"]]
        seen_earlier[winner_indices], is_shared[winner_indices] = (
            False,
            responses["shared"],
        )
        return (
            seen_earlier[self._groups] | (self._doc_ids > self._first[self._groups]),
            is_shared[self._groups],
        )
