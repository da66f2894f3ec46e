"""Small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from nightledger.llm.queries import TRAINING_TOKENIZER
from nightledger.llm.tokenizing import get_tokenizer_path
from nightledger.operators.frames import create_local_df

# Column names the operators use internally. Input columns with these names must not affect the results.
CONFLICTING_COLUMNS = "batch kept score size shard text_key row_id profile length piece token_ids verdict doc row serial".split()


def generate_text(
    seed: int, num_words: int, syllables: str = "ta ne ko ri su ma lo vi"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "x"),
    (5, "X"),
    (6, "Ünï ÇÖDÉ 漢字 🙂 no break \x1c\x00 　 \u0085x"),
    (7, "it's  \n\n  <|endoftext|> 12 345 we'll   "),
    (8, "a" * 30_000),
    (9, generate_text(1, 30_000)),
    (10, "same line\n\nsame line\n \n \nsame line\r\nother"),
    (11, generate_text(2, 60)),
    (11, generate_text(2, 60)),
    (11, generate_text(3, 60)),
    (None, generate_text(2, 60).upper()),
    (None, None),
    (-5, "1234 5678 !!!"),
    (2**62, "one two three four five " * 6),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with the operators' internal ones."""
    df = create_local_df(spark, rows, StructType.fromDDL(schema)).coalesce(3)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_documents(data_dir: str) -> list[tuple[int, str]]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_file: str = TRAINING_TOKENIZER
) -> list[list[int]]:
    """Encode each full text directly with the tokenizers library and append the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(tokenizer_file)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
