"""Helpers for building small test corpora. All words and texts are synthetic."""

import random
import re

from wardhouse.llm.corpus import TABLES
from wardhouse.session import create_local_df

SYLLABLES = {
    "aa": "ka ki ku ta to na no mi ru sa".split(),
    "bb": "sch ung ber ge lich ein tz pf ö ach".split(),
    "cc": "да не по ст ов ли ра ко ет жи".split(),
}

# Edge cases: null, empty, whitespace only, no letters, unusual Unicode, special tokens, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "12 34 ... !!",
    "x",
    "It's  they'LL\n\n we'd ,a.b, c  d  e  　\nf\x85 g\x1c h",
    "é ́a İstanbul ΟΔΟΣ. ﬁ 👩‍👩‍👧 가 漢字かな\x00end",
    "a<|endoftext|> b <|startoftext|>.<|endoftext",
    "z" * 40_000,
]


def words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed, n_words, lang="aa"):
    """Generate sentences of random words. The output is deterministic for the given arguments."""
    rng = random.Random(f"{seed} {lang}")
    random_words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in random_words
    ).strip()


def make_documents(spark, texts, ids=None, langs=None, sources=None):
    """Build a documents DataFrame. By default, ids are sequential from 0 and the metadata columns are null."""
    nulls = [None] * len(texts)
    rows = zip(
        range(len(texts)) if ids is None else ids,
        texts,
        langs or nulls,
        sources or nulls,
        nulls,
        strict=True,
    )
    return create_local_df(spark, rows, TABLES["documents"])


def collect_by_id(df):
    """Collect rows into a dict keyed by `doc_id`."""
    return {row.doc_id: row for row in df.collect()}
