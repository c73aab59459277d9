"""Predefined queries on the standard tables. Each returns the metrics and checksums used to audit a run."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillvec.llm.bpe import (
    PACKED_ID_DTYPE,
    Vocabulary,
    decode_ids,
    encode_texts,
    tokenizer_path,
)
from quillvec.llm.chat import audit_examples, format_parts
from quillvec.llm.collocations import mine_collocations
from quillvec.llm.embedding_dedup import embedding_groups
from quillvec.llm.language import fit_profiles, identify_language
from quillvec.llm.minhash import MinHashSettings, near_duplicate_groups
from quillvec.llm.packing import split_into_pieces, place_pieces
from quillvec.llm.quantization import encode_vectors, fit_codebooks
from quillvec.llm.repeats import RepeatSettings, remove_repeats
from quillvec.llm.search import top_k
from quillvec.llm.sharding import assign_shards
from quillvec.llm.substrings import remove_repeated_words
from quillvec.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity, score_toxicity
from quillvec.operators.skew import join_aggregates
from quillvec.session import checkpoint
from quillvec.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
TRAINING_TOKENIZER = "byte_bpe_50k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables defined in :data:`SCHEMAS`."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set, used for evaluation and never for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a word-bigram Jaccard similarity of at least 0.8, marking each group's first as kept."""
    return near_duplicate_groups(
        _texts(spark, data_dir), MinHashSettings(shingle_words=2)
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 1], ' ') FOR i IN range(1, greatest(len(w), 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sharing AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM sharing JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reachable USING (doc_id) GROUP BY doc_id, n
"""


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of roughly equal byte size, keeping identical texts in the same shard."""
    docs = _texts(spark, data_dir).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.sha2("text", 256).alias("digest"),
    )
    return assign_shards(docs, 8, "digest", "size").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    predicted = (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out(), F.col("toxicity").alias("score"), predicted
    )


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product of every 100th embedding, as ground truth for evaluating an index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings.filter("vec_id % 100 = 0"), embeddings)


LARGEST_INNER_PRODUCTS_SQL = """
WITH fixed AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM fixed q JOIN fixed c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format each conversation as a training example and return audit digests of its token ids and loss mask.

    Examples are processed part by part, so no task has to hold a very large one in memory.
    """
    vocabulary = Vocabulary.from_tokenizer_json(tokenizer_path(TRAINING_TOKENIZER))
    return audit_examples(format_parts(turns, vocabulary), vocabulary)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95, marking each group's first as kept."""
    return embedding_groups(read_table(spark, data_dir, "embeddings"))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and split documents into training pieces, with the same ids as the ``tokenizers`` library's defaults."""
    vocabulary = Vocabulary.from_tokenizer_json(tokenizer_path(TRAINING_TOKENIZER))
    return split_into_pieces(docs, vocabulary, END_OF_DOCUMENT, match_special=True)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token training sequences and return the position of each piece."""
    pieces = document_pieces(_texts(spark, data_dir))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, returning its token count and checksums."""
    vocabulary = Vocabulary.from_rank_file(tokenizer_path(MULTILINGUAL_RANKS))
    encoded_df = encode_texts(_texts(spark, data_dir), vocabulary).drop("offsets")
    return decode_ids(encoded_df, vocabulary).select(
        "doc_id",
        (F.length("ids") / PACKED_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language using profiles trained without the held-out documents."""
    profiles = fit_profiles(
        read_table(spark, data_dir, "documents").filter(~held_out())
    )
    predictions_df = identify_language(_texts(spark, data_dir), profiles)
    return predictions_df.select(
        "doc_id", held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def _total_removed_length() -> Column:
    return F.expr(
        "aggregate(removed, 0L, (so_far, span) -> so_far + span.end - span.start)"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, returning exact byte counts and a checksum of the rest."""
    deduplicated_df = remove_repeats(
        _texts(spark, data_dir), RepeatSettings(whole_characters=False)
    )
    return deduplicated_df.select(
        "doc_id",
        (F.octet_length("text") + _total_removed_length()).alias("n_bytes"),
        _total_removed_length().alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("text", 256).alias("kept_sha256"),
    )


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, which help identify terminology, names and boilerplate."""
    return mine_collocations(read_table(spark, data_dir, "documents"))


LANGUAGE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS w
    FROM documents
), spans AS (
    SELECT start, size FROM range(1, 6) starts(start), range(1, 6) sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM (
        SELECT lang, unnest([w[i:i + size - 1] FOR i IN range(1, len(w) - size + 2)]) AS words
        FROM pieces, spans WHERE start = 1)
    GROUP BY ALL HAVING f >= 100
), absorbed AS (
    SELECT inside.lang, inside.words FROM counts longer, spans, counts inside
    WHERE size < len(longer.words) AND inside.lang = longer.lang
        AND inside.words = longer.words[start:start + size - 1] AND longer.f >= inside.f
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
        (1000::HUGEINT * c.f * n // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, words)) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN (SELECT lang, sum(len(w))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored QUALIFY rank <= 2000
"""


def repeated_word_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams seen in earlier documents, returning word counts and a checksum of the remaining words."""
    deduplicated_df = remove_repeated_words(_texts(spark, data_dir))
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        _total_removed_length().alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


REPEATED_WORD_RUNS_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS w FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM words
), judged AS (
    SELECT doc_id, word, place, len(run) = 13 AND doc_id > min(doc_id) OVER (PARTITION BY run) AS repeated FROM windows
), covered AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 8-byte product quantization code, its error and the total error for its label.

    Null labels form a single group. A label's error is null if it overflows a long.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings)
    encoded_df = checkpoint(
        encode_vectors(embeddings.withColumn("label", F.struct("label")), codebooks)
    )
    total_error = F.when(F.every(F.isnotnull("error")), F.try_sum("error"))
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return join_aggregates(
        encoded_df,
        encoded_df.groupBy("label").agg(total_error.alias("label_error")),
        "label",
        ["vec_id"],
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
