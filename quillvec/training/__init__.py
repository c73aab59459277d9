"""Paragraph-vector (PV-DBOW) and skip-gram training with negative sampling."""
