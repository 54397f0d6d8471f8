"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement reads the tables as views named after them (``reviews``,
``products``, ``train_batches`` ...) and is used by the test suite to check
the Spark jobs on real tables.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def _quoted_stop_words() -> str:
    from opinio.functions.text import ENGLISH_STOP_WORDS
    return ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


# Placeholders that stand for another statement of this folder, used as a subquery.
PIECES = {
    "FILTERED_DOCS": "neural_filtered_docs",
    "FILTERED_TERMS": "neural_filtered_terms",
    "NEURAL_VOCABULARY": "neural_vocabulary",
    "TRAIN_VOCABULARY": "train_vocabulary",
    "TRAINING_HISTORY": "training_history",
    "EARLY_STOPPING": "early_stopping",
    "ENCODED_TOKENS": "encoded_tokens",
    "NEURAL_TFIDF_COUNTS": "neural_tfidf_counts",
    "WORD_TOKENS": "word_tokens",
    "LINEAR_VOCABULARY": "linear_vocabulary",
}


def _body(name: str) -> str:
    """A statement without its leading comment line."""
    return _read(name).split("\n", 1)[1]


def load_sql(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with its shared pieces filled in."""
    sql = _read(name)
    while any("{" + key + "}" in sql for key in PIECES):
        for key, piece in PIECES.items():
            sql = sql.replace("{" + key + "}", _body(piece))
    return sql.replace("{STOP_WORDS}", _quoted_stop_words())
