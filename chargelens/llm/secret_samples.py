"""Synthetic training samples for the secret scanner, for use when no labelled data is available.

Negative samples are identifiers built from adjacent corpus words and common programming terms.
Positive samples are hash digests in the encodings typically used for keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.frames import explode_structs, make_struct
from chargelens.llm.corpus import TEXT, sanitized_text
from chargelens.llm.learning import bounded_sample

# Words that are common in the names of variables, functions and files.
PROGRAMMING_WORDS = """
    abstract account action adapter add address application argument array async attribute auth backup
    batch block buffer builder button by cache callback category change check child class click client
    code column command component config connection container content context controller convert count
    create current customer data database date debug default delete description device directory display
    document download element enable engine entry error event exception execute export factory field file
    filter find first format from function get global group handler header helper http id image import
    index input instance interface item java job json key language last layout length library limit link
    list listener load local log main manager map max message method model module name network next node
    number object of offset option order output package page parse path policy pool process project
    property provider public query queue read remove request resource response result row schema search
    security select server service session set size source src start state status stream string system
    table task template test text thread time timeout to type update url user util validate value version
    view width window with worker write
""".split()

_WORDS_PER_IDENTIFIER = 3
_EXCERPT_CHARS = 200


def bootstrap_samples(
    docs: DataFrame, max_documents: int = 2_000, program_names: int = 10_000
) -> DataFrame:
    """Generate a class-balanced training set with ``token`` and ``is_random`` columns.

    One excerpt is sampled from each of at most ``max_documents`` documents. Another ``program_names``
    identifiers are built from `PROGRAMMING_WORDS`, so an empty corpus still yields samples.
    """
    start = (
        F.pmod(
            F.xxhash64(TEXT), F.greatest(F.length(TEXT) - _EXCERPT_CHARS, F.lit(1))
        ).cast("int")
        + 1
    )
    excerpts = docs.select(
        sanitized_text(F.substring(TEXT, start, _EXCERPT_CHARS)).alias(TEXT)
    )
    phrase_pattern = " ".join(["[A-Za-z]{2,}"] * _WORDS_PER_IDENTIFIER)
    corpus_phrases = bounded_sample(excerpts, max_documents).select(
        F.explode(F.regexp_extract_all(F.lower(TEXT), F.lit(phrase_pattern), 0)).alias(
            "phrase"
        )
    )

    vocabulary = F.split(F.lit(" ".join(PROGRAMMING_WORDS)), " ")
    sampled_words = (
        vocabulary[F.pmod(F.hash("id", F.lit(position)), F.lit(len(PROGRAMMING_WORDS)))]
        for position in range(_WORDS_PER_IDENTIFIER)
    )
    code_phrases = docs.sparkSession.range(program_names).select(
        F.concat_ws(" ", *sampled_words).alias("phrase")
    )

    phrase = F.col("phrase")
    samples = make_struct(
        token=_generate_identifier(phrase), is_random=False
    ), make_struct(token=_generate_secret(phrase), is_random=True)
    return corpus_phrases.union(code_phrases).select(explode_structs(samples))


def _generate_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.pmod(F.hash(phrase), F.lit(2100)).cast("string")
    naming_styles = [
        join_words(F.initcap(phrase), ""),
        join_words(F.upper(phrase), "_"),
        join_words(F.upper(phrase), ""),
        join_words(F.concat_ws(" ", phrase, number), "_"),
        join_words(F.concat_ws(" ", number, phrase), "-"),
        *(join_words(phrase, separator) for separator in ("", "_", "/")),
    ]
    return _choose_by_hash(naming_styles, phrase)


def _generate_secret(seed: Column) -> Column:
    digest = F.sha2(seed, 256)
    base64 = F.base64(F.unhex(digest))
    url_safe = F.translate(base64, "+/", "-_")
    alnum = F.translate(base64, "+/=", "")
    return _choose_by_hash(
        [
            digest,
            F.upper(digest),
            base64,
            url_safe,
            alnum,
            F.upper(alnum),
            F.lower(alnum),
        ],
        seed,
    )


def _choose_by_hash(choices: Sequence[Column], seed: Column) -> Column:
    return F.array(*choices)[F.pmod(F.xxhash64(seed), F.lit(len(choices))).cast("int")]
