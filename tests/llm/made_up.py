"""Test document builders. All texts, including the junk and corrupted ones, are synthetic."""

import random

from tests.made_up import BIG_ID, make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use for their own intermediate and output columns.
CLASHING_COLUMNS = """row content checksum lane lanes first keep_id size offset key pass shard order block address
    count score kept ids decoded digest label cell tile part n_tokens component_id""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "One two three",
    "one  TWO\tthree\n",
    "É é ß İ ǅ Σς",
    "é É ß İ ǅ Σς",
    "no break here\x1c\x85 　 ",
    "nul\0inside \0\0",
    "it's they'RE 'll ''s 1234567 3.5% — ok?!  \n\n",
    "日本語のテキスト \U0001f415\U0001f3fd é �\U0010ffff",
    "before<|endoftext|> after <|endoftext|><|endoftext",
    "12345 !!!",
]


def documents(spark, texts):
    """Build a three-partition DataFrame from a {doc_id: text} mapping or (doc_id, text) rows."""
    return make_df(
        spark, texts.items() if isinstance(texts, dict) else texts, DOCUMENT_SCHEMA
    ).repartition(3)


def with_clashing_columns(docs, *excluded):
    """Add columns with conflicting names, which operators must neither read nor fail on."""
    names = [name for name in CLASHING_COLUMNS if name not in excluded]
    return docs.selectExpr(
        "*", *(f"map('extra', 1) AS `{name}`" for name in [*names, "dotted.name"])
    )


def make_edge_case_corpus() -> dict:
    """Return `EDGE_CASE_TEXTS` keyed by document ID, including negative and very large IDs."""
    return dict(zip([-BIG_ID, BIG_ID, -1, *range(1000, 2000)], EDGE_CASE_TEXTS))


def prose(
    rng: random.Random,
    num_words: int,
    syllables=("ka", "lo", "mi", "ren", "sté", "u", "vo", "zen"),
) -> str:
    """Generate sentences of synthetic words built from random syllables."""
    vocabulary = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(vocabulary[start : start + 11]).capitalize()
        for start in range(0, num_words, 11)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n"]) for sentence in sentences
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Randomly delete words or replace them with one or two copies of a new word."""
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = [f"new{rng.randrange(10**6)}"] * rng.choice(
            [len(words) < 2, 1, 1, 2]
        )
    return " ".join(words)


def make_corpus_with_duplicates(seed: int) -> dict:
    """Build a corpus of originals, exact and near duplicates, shared passages and periodic text with random IDs, plus edge cases."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 20, 60, 200])) for _ in range(30)]
    for _ in range(90):
        texts.append(
            apply_random_edits(rng, rng.choice(texts), rng.choice([0, 1, 2, 5]))
        )
    passage = prose(rng, 50)
    texts += [
        f"{prose(rng, rng.randrange(30))} {passage} {prose(rng, rng.randrange(9))}"
        for _ in range(40)
    ]
    texts += [
        texts[0].upper(),
        "a" * 400,
        "ab " * 200,
        "ab " * 34,
        f"{passage} {passage}",
    ]
    return (
        dict(zip(rng.sample(range(500), len(texts)), texts)) | make_edge_case_corpus()
    )
