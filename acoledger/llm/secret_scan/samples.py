"""Labelled training samples for the default model. All keys are synthetic, derived from hashes.

Ordinary identifiers are built in common naming styles from corpus phrases and common programming
words, so long words in the corpus's languages are learned as non-secret.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acoledger.llm.expressions import index_range, let, find_all_matches, text_or_empty
from acoledger.llm.sampling import hash_sample
from acoledger.operators.frames import union_by_name

# Alphabets commonly used to encode keys.
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_uppercase + string.digits,
    string.ascii_lowercase + string.digits,
    string.ascii_letters,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Common words in code identifiers, config keys and URLs.
_PROGRAM_WORDS = (
    """access account add address api app application args array async attribute auth
    backup base batch block buffer build bytes cache callback check class client close config
    connection content context copy count create css ctx current data database debug default delete
    description dict directory display docs download element encoding environment error event
    exception export factory field file filter flags format from function get graph group handler
    hash header height helper host html http https id image import index info init input instance
    is item java job json key layout length level library list load lock log manager max message
    method min model module msg name network new next node number object of offset open options org
    output package page parse password path policy process product project property proxy ptr public
    python query queue read request resource response result schema script search secret server
    service session set settings size socket source sql src ssl start state status stream string
    struct sync system table test text thread time tmp to token type unknown update url user utils
    value version view width window with worker write www xml""".split()
)
# Patterns repeated in horizontal rules, table borders and placeholders.
_PLACEHOLDER_PATTERNS = (
    "-",
    "_",
    "/",
    "+",
    "-+",
    "+-------",
    "x",
    "X",
    "xxxx-",
    "XXXX-",
    "0",
)
_SEPARATORS = (*[""] * 6, *["_"] * 4, "-", "-", "/", "/", "__", "--")
_PHRASE_CHARS = 80
_PLAIN_WORD = r"(?<=\s)\p{L}\p{Ll}*+(?=[\s.,;:!?])"


def _seeded_random_int(seed: Column, salt: str, bound: Column | int) -> Column:
    """Return a pseudorandom integer in [0, ``bound``), determined by ``seed`` and ``salt``."""
    return F.pmod(F.xxhash64(seed, F.lit(salt)), bound).cast("int")


def _seeded_choice(seed: Column, salt: str, *options: Column | str) -> Column:
    return F.array(*map(F.lit, options))[_seeded_random_int(seed, salt, len(options))]


def _format_identifier(seed: Column, words: Column) -> Column:
    """Join words into an identifier in a random naming style, sometimes with a numeric suffix."""
    phrase = F.lower(F.array_join(words, " "))
    camel_case = F.concat(
        F.substring(phrase, 1, 1), F.substr(F.initcap(phrase), F.lit(2))
    )
    cased = _seeded_choice(
        seed,
        "case",
        phrase,
        phrase,
        phrase,
        camel_case,
        F.initcap(phrase),
        F.upper(phrase),
    )
    date = F.date_from_unix_date(_seeded_random_int(seed, "day", 22_000))
    suffix = _seeded_choice(
        seed,
        "number",
        *(
            _seeded_random_int(seed, "digits", bound).cast("string")
            for bound in (10, 100, 100_000)
        ),
        *(F.date_format(date, fmt) for fmt in ("yyyy", "yyyyMMdd", "yyyy MM dd")),
    )
    suffixed = F.concat_ws(
        " ", cased, F.when(_seeded_random_int(seed, "numbered", 6) == 0, suffix)
    )
    return F.replace(suffixed, F.lit(" "), _seeded_choice(seed, "joint", *_SEPARATORS))


def _sample_corpus_phrases(documents: DataFrame, count: int) -> DataFrame:
    """Sample a few neighbouring words from each of at most ``count`` documents."""
    texts_df = documents.select("doc_id", text_or_empty().alias("text"))
    seed = F.xxhash64("doc_id", "text")
    snippet = F.substring(
        "text", _seeded_random_int(seed, "place", F.length("text") + 1), _PHRASE_CHARS
    )
    snippets_df = hash_sample(
        texts_df.select(seed.alias("seed"), snippet.alias("text")), count, "seed"
    )
    return snippets_df.select(
        "seed", find_all_matches(F.col("text"), _PLAIN_WORD).alias("words")
    )


def _generate_program_phrases(spark: SparkSession, count: int) -> DataFrame:
    def build_phrase(vocabulary: Column) -> Column:
        indices = (
            _seeded_random_int(F.col("id"), f"word {i}", len(_PROGRAM_WORDS))
            for i in range(5)
        )
        return F.array(*(vocabulary[index] for index in indices))

    words = let(F.split(F.lit(" ".join(_PROGRAM_WORDS)), " "), build_phrase)
    return spark.range(count).select(F.col("id").alias("seed"), words.alias("words"))


def generate_random_keys(spark: SparkSession, count: int) -> DataFrame:
    """Generate ``count`` synthetic keys of 16 to 48 characters in a ``value`` column."""
    seed = F.col("id")

    def build_key(alphabet: Column) -> Column:
        def pick_char(position: Column) -> Column:
            index = _seeded_random_int(
                F.struct(seed, position), "character", F.length(alphabet)
            )
            return F.substring(alphabet, index + 1, 1)

        return F.array_join(
            F.transform(
                index_range(16 + _seeded_random_int(seed, "length", 33)), pick_char
            ),
            "",
        )

    return spark.range(count).select(
        let(_seeded_choice(seed, "alphabet", *_KEY_ALPHABETS), build_key).alias("value")
    )


def build_labelled_samples(documents: DataFrame, count: int = 20_000) -> DataFrame:
    """Build training samples with ``value`` and ``is_secret`` columns.

    Generates at most ``count`` each of keys, corpus identifiers and programming identifiers, plus
    a few horizontal rules and placeholders labelled as non-secret. Only plain alphabetic words are
    taken from ``documents``, so the model does not learn the corpus's own secrets. Empty input
    still yields the programming identifiers.
    """
    spark = documents.sparkSession
    seed = F.col("seed")
    phrases_df = union_by_name(
        [
            _sample_corpus_phrases(documents, count),
            _generate_program_phrases(spark, count),
        ]
    )
    identifier = _format_identifier(
        seed, F.slice("words", 1, 2 + _seeded_random_int(seed, "words", 4))
    )
    placeholder = F.repeat(
        _seeded_choice(F.col("id"), "filler", *_PLACEHOLDER_PATTERNS), 16
    )
    non_secret_df = phrases_df.select(identifier.alias("value")).union(
        spark.range(count // 100).select(placeholder)
    )
    samples_by_label = {False: non_secret_df, True: generate_random_keys(spark, count)}
    return union_by_name(
        df.withColumn("is_secret", F.lit(label))
        for label, df in samples_by_label.items()
    )
