"""Text and table builders for tests. All words, insults, chats and pages are synthetic."""

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa

from curbflow import llm

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS",
    "\x00 nul\x1c separators\xa0that are none",
    "ÄÖÜ İstanbul ΟΔΟΣ ǅ ß ſ é ½ ² 漢字かな 한글 \U0001f695‍️",
    "it's 'tis we'll 12345 a.b,c -- <|endoftext|>x<|startoftext|> <|ENDOFTEXT|>",
    "line\nline\n\nline\r\nline\n \n \n",
    "a a a a a a a a",
]

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = "score fingerprint identity row repeat kept group carried words matches count guess a.b".split()


class TextGenerator:
    """Generate random text from a synthetic vocabulary with Zipf-like word frequencies."""

    def __init__(
        self, syllables: str = "ba de ki lo mu na pe ri so tu va ze", seed: int = 0
    ):
        self.random = random.Random(seed)
        vocab_rng = random.Random(syllables)
        self.vocabulary = [
            "".join(vocab_rng.choices(syllables.split(), k=vocab_rng.randint(1, 4)))
            for _ in range(3000)
        ]
        self.weights = [1 / (rank + 5) for rank in range(len(self.vocabulary))]

    def words(self, count: int) -> list[str]:
        return self.random.choices(self.vocabulary, self.weights, k=count)

    def text(self, count: int = 120) -> str:
        return " ".join(self.words(count))


def make_documents(spark, texts, ids=None, lang="xx", source="web"):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame(
        [(doc_id, text, lang, source) for doc_id, text in zip(ids, texts)],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def run_sql_file(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return pa.table(
            conn.sql((Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text())
        )
