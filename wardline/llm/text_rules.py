"""Quality rules for texts: a table of limits on ratios, compiled into one projection of Spark expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
WINDOW = 3

# Frequent function words of English, French, German and Spanish, counted where they stand in lower case without a mark.
STOP_WORDS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were with "
    "au aux ce cette dans des du elle en est et il la le les ne par pas plus pour que qui sur un une "
    "auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "con de del el es esta la las lo los no para por que se su una y"
).split()

# Ratio, lowest and highest value allowed.  Ratios are named after the counts that they divide.
LIMITS = (
    ("chars_per_word", 2.5, 14.0),
    ("symbols_per_word", None, 0.3),
    ("shouts_per_word", None, 0.3),
    ("stop_words_per_word", 0.06, None),
    ("dup_lines_per_line", None, 0.5),
    ("bullet_lines_per_line", None, 0.9),
    ("cut_lines_per_line", None, 0.5),
)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside any window of three words that the text holds at least twice.

    The windows' places are sorted by 32 bits of a hash, so that equal windows
    stand side by side.  Neighbours are compared word by word; should two
    different windows share their hash, the text's windows are sorted by their words.
    """

    def key(word: Column, at: Column) -> Column:
        hashed = F.xxhash64(word, *[F.get(words, at + k) for k in range(1, WINDOW)])
        return F.shiftleft(hashed, 32).bitwiseOR(at.cast("long"))

    def place(key: Column) -> Column:
        return key.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")

    def text(at: Column) -> Column:
        return F.concat_ws(" ", *[F.get(words, at + k) for k in range(WINDOW)])

    def covered(places: Column) -> Column:
        return F.aggregate(
            F.sort_array(places), F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
            lambda so_far, at: F.struct((so_far["total"] + F.least(F.lit(WINDOW), at - so_far["last"])).alias("total"), at.alias("last")),
            lambda so_far: so_far["total"],
        )

    def by_words(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: w["text"].eqNullSafe(F.get(windows, i - 1)["text"]) | w["text"].eqNullSafe(F.get(windows, i + 1)["text"]))
        return covered(F.transform(twice, lambda w: w["at"]))

    def alike(a: Column, b: Column) -> Column:
        return F.coalesce(F.shiftright(a.bitwiseXOR(b), 32) == 0, F.lit(False))

    def repeated(keys: Column) -> Column:
        found = F.filter(keys, lambda key, i: alike(key, F.get(keys, i + 1)) | alike(key, F.get(keys, i - 1)))
        return F.when(F.size(found) > 0, _with(found, compared)).otherwise(0)

    def compared(found: Column) -> Column:
        clash = F.exists(
            F.zip_with(found, F.slice(found, F.lit(2), F.size(found)), lambda a, b: alike(a, b) & (text(place(a)) != text(place(b)))),
            lambda x: x,
        )
        windows = F.sort_array(F.transform(found, lambda key: F.struct(text(place(key)).alias("text"), place(key).alias("at"))))
        return F.when(clash, _with(windows, by_words)).otherwise(covered(F.transform(found, place)))

    starts = F.slice(F.transform(words, key), F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    return _with(F.sort_array(starts), repeated)


def _word_counts(words: Column) -> Column:
    return F.struct(
        F.size(words).alias("words"), F.length(F.array_join(words, "")).alias("chars"),
        F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).alias("stop_words"), _repeat_words(words).alias("repeat_words"),
    )


def _line_counts(lines: Column) -> Column:
    """Counts over the lines that hold a word."""
    bullets = F.filter(lines, lambda x: x.startswith("- ") | x.startswith("* ") | x.startswith("• "))
    cut = F.filter(lines, lambda x: x.endswith("...") | x.endswith("…"))
    return F.struct(
        F.size(lines).alias("lines"), (F.size(lines) - F.size(F.array_distinct(lines))).alias("dup_lines"),
        F.size(bullets).alias("bullet_lines"), F.size(cut).alias("cut_lines"),
    )


def measures(text: Column) -> Column:
    """A struct with ``word`` and ``line`` counts and the numbers of ``symbols`` and ``shouts`` (runs of ! and ?)."""

    def of(t: Column) -> Column:
        return F.struct(
            _with(F.filter(F.split(t, SPACE), lambda w: w != ""), _word_counts).alias("word"),
            _with(F.filter(F.split(t, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != ""), _line_counts).alias("line"),
            F.length(F.regexp_replace(t, f"[^{SYMBOLS}]+", "")).alias("symbols"),
            F.regexp_count(t, F.lit(r"[!?]{2,}")).alias("shouts"),
        )

    return _with(F.coalesce(text, F.lit("")), of)


def _ratio(name: str, m: Column) -> Column:
    counts = {
        **{k: m["word"][k] for k in ("words", "chars", "stop_words", "repeat_words")},
        "symbols": m["symbols"], "shouts": m["shouts"],
        **{k: m["line"][k] for k in ("lines", "dup_lines", "bullet_lines", "cut_lines")},
    }
    part, whole = name.split("_per_")
    return F.try_divide(counts[part], counts[whole + "s"])


def _broken(name: str, low: float | None, high: float | None, m: Column) -> Column:
    ratio = _ratio(name, m)
    outside = (ratio < low if low is not None else F.lit(False)) | (ratio > high if high is not None else F.lit(False))
    return F.when(outside, F.lit(name))


def judge_texts(docs: DataFrame, limits: Sequence[tuple[str, float | None, float | None]] = LIMITS) -> DataFrame:
    """Measure every whole text and say whether it keeps all limits.

    A text fails the base rules with under 50 words, or with more than half of
    its words in repeated windows of three.  ``limits`` holds (ratio, lowest,
    highest) with ratios such as ``symbols_per_word``; ``broken`` lists those
    that a text doesn't keep.  Returns ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``broken`` and ``kept``.

    A null text counts as empty and fails the base rules.  Every row is judged,
    repeated rows and null ids too; further columns are ignored.
    """
    m = F.col("m")
    found = docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id",
        m["word"]["words"].cast("long").alias("n_words"),
        m["word"]["chars"].cast("long").alias("word_chars"),
        m["symbols"].cast("long").alias("n_symbols"),
        m["line"]["dup_lines"].cast("long").alias("n_dup_lines"),
        m["word"]["repeat_words"].cast("long").alias("n_repeat_words"),
        F.array_compact(F.array(F.lit(None).cast("string"), *[_broken(*limit, m) for limit in limits])).alias("broken"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "broken", (~failed & (F.size("broken") == 0)).alias("kept"),
    )
