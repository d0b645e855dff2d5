"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

from landloom.sources.namespace import create_literal_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Inputs every operator must handle: null, empty, whitespace, mixed scripts, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "1234 ... 5678",
    "  leading and trailing  \n\n",
    "Ünïcödé ÀÉ no-break em　wide \u0085 next",
    "日本語のテキスト。ภาษาไทย 😀️ é",
    "nul\x00inside and a\x1f control",
    "it's <|endoftext|>\n\n<|endoftext|> </s> <unk> we'll  ...  ,a.b,",
]


def make_documents_df(spark, texts, ids=None, langs=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    nulls = [None] * len(texts)
    rows = zip(
        ids,
        texts,
        langs or nulls,
        sources or nulls,
        [text and len(text) or None for text in texts],
    )
    return create_literal_df(spark, list(rows), DOCUMENT_SCHEMA)


def with_clashing_columns(df, *extra_names):
    """Add columns whose names collide with the operators' intermediate or output columns."""
    default_names = [
        "document",
        "record",
        "hash",
        "size",
        "count",
        "bucket",
        "node",
        "text_hash",
        "words",
        "col",
        "a.b",
    ]
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name}`"
            for name in dict.fromkeys([*default_names, *extra_names])
        ),
    )


def prose(
    seed,
    num_words,
    syllables=("ta", "ko", "mi", "ru", "sen", "lo", "vi", "dan", "pe", "chu"),
):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 5))) for _ in range(num_words)
    )
