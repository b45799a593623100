"""Small test corpora. All texts are synthetic, including the malformed ones."""

import random
import re
import zlib
from collections import namedtuple
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

Doc = namedtuple("Doc", "doc_id text lang source", defaults=("en", "web"))
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "en": "th er ing and ou wh ly st ed".split(),
    "fr": "eau é ment oi que ç le ier".split(),
    "ru": "ст но ов ен то ра ий жи".split(),
}
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "score row shard unit copies fingerprint group text_hash listed_id count weight size train "
    "prediction chosen_source seeds item_id odd.name"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def is_in_holdout_fold(doc: Doc, n_folds: int) -> bool:
    return (
        doc.doc_id is not None and zlib.crc32(str(doc.doc_id).encode()) % n_folds == 2
    )


def rank_of(doc: Doc) -> float:
    return float("inf") if doc.doc_id is None else doc.doc_id


def generate_text(seed, n_words: int, lang: str = "en") -> str:
    rng = random.Random(f"{seed}{lang}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


BENCHMARK = [
    (7, generate_text("item", 30)),
    (8, None),
    (9, "too short"),
    (7, generate_text("item", 30)),
]


def make_edge_case_docs() -> list[Doc]:
    """Build documents in three languages, plus rows for every edge case the operators handle."""
    sources = ["web", "web", "books", "Zines", "été", None]
    docs = [
        Doc(i, generate_text(i, 40 + 3 * i, lang), lang, sources[i // 3 % 6])
        for i, lang in enumerate(list(SYLLABLES) * 20)
    ]
    passage = generate_text("shared", 55)
    long_text = generate_text("long", 9000)
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c ",
        "12 345 ... !!",
        "One",
        "TWO Wörds",
        '\x00\x00 nul\x00 \x1c \x85 \xa0   é İß ΣΑΣ 😀😀 日本語の文 <|endoftext|> it\'s "so"',
        docs[3].text,
        docs[3].text.upper(),
        docs[57].text + " extra",
        f"{generate_text('a', 9)}\n{passage}\n\n{generate_text('b', 9)}",
        f"  {passage}\t{passage} ",
        passage.replace(" ", "\r\n"),
        "la " * 400,
        "x" * 70_000,
        "line one\nline one\n \n \nline one\r\n#$% a|b <c>\nline one",
        f"{generate_text('c', 30)} {BENCHMARK[0][1]} {generate_text('d', 30)}",
        long_text,
        long_text[20_000:] + " é" + long_text[:300],
    ]
    docs += [Doc(100 + i, text) for i, text in enumerate(texts)]
    docs += [Doc(200 + i, docs[6].text) for i in range(30)]
    return docs + [
        Doc(-5, docs[12].text, None, None),
        Doc(2**62, generate_text("far", 70), None, "books"),
        docs[21],
        docs[21],
        Doc(22, generate_text("twin", 60)),
        Doc(None, generate_text("nameless", 60)),
        Doc(None, generate_text("nameless", 60)),
        Doc(None, docs[30].text),
        Doc(None, None, None, None),
    ]


def to_arrow_table(docs: list[Doc]) -> pa.Table:
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array([name] * len(docs), pa.string()))
    return table


def create_docs_df(spark, docs: list[Doc]):
    return spark.createDataFrame(to_arrow_table(docs)).repartition(3)


def write(folder: Path, docs: list[Doc]) -> str:
    pq.write_table(to_arrow_table(docs), folder / "documents.parquet")
    benchmark = pa.Table.from_pylist(
        [{"item_id": item, "text": text} for item, text in BENCHMARK]
    )
    pq.write_table(benchmark, folder / "benchmark.parquet")
    return str(folder)


def read(folder: str) -> list[Doc]:
    rows = pq.read_table(
        f"{folder}/documents.parquet", columns=SCHEMA.names
    ).to_pylist()
    return [Doc(**row) for row in rows]
