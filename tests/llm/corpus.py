"""Small test corpora. All text is synthetic, including the insults and the malformed strings."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from scorebook.session import create_local_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\r\x0b\x0c",
    "x",
    "Two words",
    "  padded,   and\r\n\r\nbroken \n up!\n",
    "it's 12,345.6 o'clock... isn't it?",
    "École STRASSE straße İstanbul ΟΔΟΣ é ́a",
    "no break   wide　 spaces \u0085 here \x1c\x00 and controls",
    "漢字だけの文章 🙂👩‍👩‍👧",
    "a <|endoftext|> in the text",
    "w" * 5000,
    "again " * 700,
)


def generate_prose(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ta", "ri", "mon", "el", "su", "ka"),
) -> str:
    """Generate sentences of random words built from the given syllables."""
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    )
    return " ".join(sentences)


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with up to three partitions, adding ``extra_columns`` as constant columns."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").coalesce(3)
    return df.select("*", *(F.lit("theirs").alias(name) for name in extra_columns))


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple]:
    """Enumerate the given and edge-case texts, then append a duplicate row, a duplicate ID and two null-ID rows."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under the same id"),
        (None, rows[2][1]),
        (None, None),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def encode(tokenizer_file: str, text: str | None) -> Encoding:
    """Return the reference encoding of the full text from the ``tokenizers`` library."""
    return _tokenizer(tokenizer_file).encode(text or "", add_special_tokens=False)


def connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[Hashable]]:
    """Return the connected component of each node, including the node itself."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_by_node = {}
    for node in range(num_nodes):
        if node not in component_by_node:
            component, frontier = set(), {node}
            while frontier:
                component |= frontier
                frontier = (
                    set().union(*(neighbours[member] for member in frontier))
                    - component
                )
            component_by_node.update(dict.fromkeys(component, component))
    return [component_by_node[node] for node in range(num_nodes)]


def min_id(ids: Iterable[int | None]) -> int | None:
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@cache
def _tokenizer(tokenizer_file: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return tokenizer
