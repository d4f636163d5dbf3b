"""Quality rules whose cutoffs come with a guarantee.

A rule rejects a text when one of its measures, such as symbols per word, is too
high.  How high is learned from labelled documents: for each kind of text and
each measure, cutoffs are tried from the mildest to the strictest, and a cutoff
holds if the labelled good documents prove that it rejects few of them.  The proof
is an exact binomial test: were the true share of good documents rejected as
large as allowed, so few rejections would be seen with a probability of at most
``error``.  That probability is divided by the number of measures and kinds of text
tested, and testing stops at the first cutoff that fails, so all cutoffs hold
together with confidence 1 - ``error``.

Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r "
SYMBOLS = r"#*$%&|<>"
#: Measures and their cutoffs, mildest first.  Each is a share between 0 and 1 (capitals: of the characters in words).
CUTOFFS = {
    "symbols_per_word": [0.9, 0.6, 0.4, 0.3, 0.2, 0.15, 0.1],
    "exclamations_per_word": [0.9, 0.6, 0.4, 0.3, 0.2, 0.15, 0.1],
    "capital_share": [0.9, 0.8, 0.6, 0.5, 0.4, 0.3],
    "duplicate_line_share": [0.9, 0.7, 0.5, 0.4, 0.3],
    "repeated_word_share": [0.48, 0.4, 0.35, 0.3],
}
#: Kinds of text with cutoffs of their own; other languages share one set.
LANGUAGES = ("de", "en", "es", "fr")


def words(text: Column) -> Column:
    """The words of a text: runs of anything but ASCII white space."""
    for space in SPACES[:-1]:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def count_in(text: Column, characters: str) -> Column:
    """How many characters of a text belong to a regular expression's character class."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds the counts that the rules need to every row, as longs.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (lines with a
    word), ``n_dup_lines`` (those that equal an earlier line), ``n_repeat_words`` (words in
    3-word windows found twice or more in the text), ``n_exclamations`` and
    ``n_capitals``.  A null text counts as empty.

    Repeated windows are found inside the row: each window's 64-bit hash is kept with its
    place, and sorting brings equal windows together.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\s]"))
    marks = F.regexp_replace(text, rf"[^!{SYMBOLS}\p{{Lu}}]+", "")  # few characters, from which several measures follow
    base = docs.withColumns({"_words": words(text), "_lines": lines, "_marks": marks}).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
        "n_symbols": count_in(F.col("_marks"), SYMBOLS),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_exclamations": count_in(F.col("_marks"), "!"),
        "n_capitals": count_in(F.col("_marks"), r"\p{Lu}"),
    })
    hashed = F.transform(
        F.sequence(F.lit(0), F.col("_words_last")),
        lambda i: F.struct(F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.cast("long").alias("at")),
    )
    base = base.withColumn("_words_last", (F.col("n_words") - 3).cast("int"))
    base = base.withColumn("_sorted", F.when(F.col("n_words") >= 3, F.sort_array(hashed)))
    same = lambda x, other: F.coalesce(x["hash"] == F.get("_sorted", other)["hash"], F.lit(False))
    repeated = F.filter("_sorted", lambda x, i: same(x, i - 1) | same(x, i + 1))
    base = base.withColumn("_repeated", F.sort_array(F.transform(repeated, lambda x: x["at"])))
    # Each repeated window adds its words up to the next one's beginning.
    added = F.transform("_repeated", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("_repeated", i + 1) - p, F.lit(3).cast("long"))))
    return base.withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0).cast("long"), lambda s, x: s + x), F.lit(0).cast("long"))).drop(
        "_words", "_lines", "_marks", "_words_last", "_sorted", "_repeated"
    )


def base_failed() -> Column:
    """Texts that no threshold can save: under 50 words, or more than half of the words repeated."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def shares() -> dict[str, Column]:
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    return {
        "symbols_per_word": per_word("n_symbols"),
        "exclamations_per_word": per_word("n_exclamations"),
        "capital_share": F.col("n_capitals") / F.greatest("word_chars", F.lit(1)),
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_word_share": per_word("n_repeat_words"),
    }


def kind(lang_col: str, languages: Sequence[str] = LANGUAGES) -> Column:
    return F.when(F.col(lang_col).isin(*languages), F.col(lang_col)).otherwise("other")


def tail_probability(rejected: Column, n: Column, share: float) -> Column:
    """P(X <= rejected) for X from a binomial distribution of ``n`` trials with probability ``share``.

    Starts from the logarithm of P(X = 0) and steps up.  Each step keeps the sum
    relative to its last term, so nothing underflows.
    """
    odds = share / (1 - share)
    start = F.struct((n * F.log(F.lit(1 - share))).alias("log_last"), F.lit(1.0).alias("total"))

    def step(s: Column, k: Column) -> Column:
        ratio = (n - k + 1) / k * odds
        return F.struct((s["log_last"] + F.log(ratio)).alias("log_last"), (s["total"] / ratio + 1).alias("total"))

    steps = F.when(rejected > 0, F.sequence(F.lit(1).cast("long"), rejected)).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(steps, start, step, lambda s: F.exp(s["log_last"] + F.log(s["total"])))


def choose_cutoffs(
    measured: DataFrame, labels: DataFrame, *, allowed: float = 0.02, error: float = 0.05, good_col: str = "quality", id_col: str = "doc_id", lang_col: str = "lang"
) -> DataFrame:
    """The strictest cutoff proven for each kind of text and measure, as (kind, name, cutoff).

    ``measured`` has the columns of :func:`measure`.  ``labels`` has ``id_col`` and ``good_col``
    (1: good).  Good documents that fail :func:`base_failed` play no part.  ``allowed`` is
    the share of good documents that all measures together may reject in a kind of
    text.  A kind with too few labels to prove anything has no rows and rejects nothing.
    """
    good = labels.where(F.col(good_col) == 1).select(id_col).distinct()
    each = F.array(*[
        F.struct(F.lit(name).alias("name"), value.alias("value"), F.array(*map(F.lit, CUTOFFS[name])).alias("cutoffs")) for name, value in shares().items()
    ])
    tested = (
        measured.where(~base_failed()).join(good, id_col, "left_semi").select(kind(lang_col).alias("kind"), F.inline(each))
        .select("kind", "name", "value", F.posexplode("cutoffs").alias("strictness", "cutoff"))
        .groupBy("kind", "name", "strictness", "cutoff").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") > F.col("cutoff")).alias("rejected"))
    )
    tests, share = len(CUTOFFS) * (len(LANGUAGES) + 1), allowed / len(CUTOFFS)
    # Above the allowed share the test can't pass, and its sum would be long.
    holds = (F.col("rejected") < F.col("n") * share) & (tail_probability(F.when(F.col("rejected") < F.col("n") * share, F.col("rejected")).otherwise(0), F.col("n"), share) <= error / tests)
    # The strictest cutoff before the first that fails.
    judged = tested.groupBy("kind", "name").agg(F.array_sort(F.collect_list(F.struct("strictness", "cutoff", holds.alias("holds")))).alias("tried"))
    failed = F.coalesce(F.get(F.filter("tried", lambda t: ~t["holds"]), F.lit(0))["strictness"], F.size("tried"))
    passed = F.filter("tried", lambda t: t["strictness"] < F.col("failed"))
    return judged.withColumn("failed", failed).select("kind", "name", F.get(passed, F.size(passed) - 1)["cutoff"].alias("cutoff")).where("cutoff is not null")


def judge(measured: DataFrame, cutoffs: DataFrame, lang_col: str = "lang") -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    ``cutoffs`` has at most a row for each kind of text and measure, so it is
    brought to Spark's driver and becomes part of the plan.
    """
    found = {(r["kind"], r["name"]): r["cutoff"] for r in cutoffs.collect()}
    too_high = F.lit(False)
    for (of, name), cutoff in sorted(found.items()):
        too_high = too_high | ((kind(lang_col) == of) & (shares()[name] > cutoff))
    return measured.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~too_high)
