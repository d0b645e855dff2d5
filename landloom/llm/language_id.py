"""Word-level language identification with a linear-chain conditional random field (CRF)."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.llm.columns import annotate, column, sanitize_utf8
from landloom.llm.kernels.crf import UNDETERMINED, LanguageTagger
from landloom.operators.relational import summarize, top_n_per_group
from landloom.sources import scratch

MAX_LANGUAGES = 100
LEXICON_WORDS = 1000
MAX_PASSAGE_WORDS = 24
PASSAGES_PER_SEQUENCE = 6
# Longer runs of letters (e.g. in scripts without spaces) are split into chunks of this size for training.
MAX_WORD_LETTERS = 40


def fit_language_tagger(
    labelled_df: DataFrame,
    max_documents: int = 1000,
    max_passages: int = 3000,
    text_col: str = "text",
    language_col: str = "lang",
    seed: int = 42,
) -> LanguageTagger:
    """Train a tagger on documents that are each labelled with a single language.

    Training uses a bounded sample: about ``max_documents`` distinct texts per language, selected by a seeded hash.
    Their 1,000 most frequent words form the language's lexicon, and up to ``max_passages`` passages of 1 to 24 words
    are sampled from throughout them. Passages are randomly concatenated into code-switched sequences with word labels.

    Rows with a null language or no letters are skipped, and texts are deduplicated. If no rows remain, the tagger has
    no languages. Raises ``ValueError`` if there are more than 100 languages.
    """
    df = labelled_df.select(
        column(language_col).cast("string").alias("lang"),
        sanitize_utf8(text_col).alias("text"),
    )
    df = df.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    df = df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    text_counts = (
        summarize(df, ["lang"], texts="approx_count_distinct(draw)")
        .orderBy("lang")
        .take(MAX_LANGUAGES + 1)
    )
    fractions = {lang: max_documents / count for lang, count in text_counts}
    if len(fractions) > MAX_LANGUAGES:
        raise ValueError(
            f"The column {language_col} holds more than {MAX_LANGUAGES} languages"
        )
    if not fractions:
        return LanguageTagger([], [])

    fraction = F.map_from_arrays(
        F.lit(list(fractions)), F.lit(list(fractions.values()))
    )[F.col("lang")]
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(rf"[\p{{L}}\p{{M}}]{{1,{MAX_WORD_LETTERS}}}"), 0
    )
    sample = df.filter(F.col("draw") / 2.0**64 + 0.5 <= fraction).dropDuplicates(
        ["lang", "draw"]
    )
    sample = scratch.materialize(sample.select("lang", "draw", words.alias("words")))
    lexicons = dict(_lexicons(sample).collect())
    passages = _sample_passages(sample, max_passages).toArrow()
    scratch.release(sample)

    tagger = LanguageTagger(
        list(fractions), [lexicons.get(lang, []) for lang in fractions]
    )
    passages = passages.sort_by([("lang", "ascending"), ("rank", "ascending")])
    labels = pc.index_in(
        passages["lang"], pa.array(tagger.languages, passages["lang"].type)
    ).to_numpy()
    tagger.fit(
        passages["passage"].combine_chunks(), labels, PASSAGES_PER_SEQUENCE, seed
    )
    return tagger


def identify_languages(
    documents: DataFrame, tagger: LanguageTagger, text_col: str = "text"
) -> DataFrame:
    """Tag every word of each text using the forward-backward algorithm, without a shuffle. Adds or replaces:

    - ``lang_pred``: the language with the highest expected word count, with ties broken alphabetically.
    - ``score``: the expected fraction of words in that language, from 0 to 1.
    - ``lang_spans``: spans of consecutive words with the same most likely ``lang``, with 0-based character offsets.

    Null texts and texts without letters get ``und``, a score of 0 and no spans, as do all texts if the tagger has no
    languages. All rows are preserved, including duplicates.
    """
    schema = "lang_pred string, score double, lang_spans array<struct<lang: string, start: bigint, end: bigint>>"
    return annotate(documents, schema, tagger, sanitize_utf8(text_col))


def filter_by_language(
    documents: DataFrame,
    tagger: LanguageTagger,
    min_score: float = 0.4,
    languages: list[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score`` and is in ``languages``, if given.

    Rows are returned unchanged. The default threshold keeps a text that is split evenly between two languages. If the
    tagger has no languages, only texts without letters are dropped.
    """
    if not tagger.languages:
        return documents.filter(sanitize_utf8(text_col).rlike(r"\p{L}"))
    tagged = identify_languages(
        documents.select(
            F.struct("*").alias("document"), column(text_col).alias("text")
        ),
        tagger,
    )
    allowed = [
        lang
        for lang in (tagger.languages if languages is None else languages)
        if lang != UNDETERMINED
    ]
    return tagged.filter(
        F.col("lang_pred").isin(allowed) & (F.col("score") >= min_score)
    ).select("document.*")


def _lexicons(sample: DataFrame) -> DataFrame:
    """Return each language's top words by document frequency, excluding words that occur in only one text."""
    occurrences = sample.selectExpr("lang", "explode(array_distinct(words)) AS word")
    doc_frequencies = summarize(occurrences, ["lang", "word"], texts="count(*)").filter(
        "texts > 1"
    )
    top_words = top_n_per_group(
        doc_frequencies, ["lang"], "texts DESC, word", LEXICON_WORDS, "rank"
    )
    return summarize(top_words, ["lang"], words="collect_list(word)")


def _sample_passages(sample: DataFrame, limit: int) -> DataFrame:
    passages = sample.selectExpr(
        "lang",
        f"""inline(transform(sequence(1, greatest(size(words), 1), {MAX_PASSAGE_WORDS}), at -> named_struct(
            'pick', xxhash64(at, draw),
            'passage', array_join(slice(words, at, 1 + pmod(hash(at, draw), {MAX_PASSAGE_WORDS})), ' '))))""",
    )
    return top_n_per_group(passages, ["lang"], "pick", limit, "rank").drop("pick")
