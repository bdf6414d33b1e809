"""Fill-in-the-middle examples: documents with a span moved to the end.

A model that reads a text left to right learns to complete a gap when the text
around the gap comes first. Each document is cut into prefix, middle and suffix
at two borders between tokens (a word with the white space before it), and
written in one of two orders behind marks.

The cut is one regular expression per row. With ``n`` tokens counted and the
borders drawn, the pattern takes exactly ``a`` tokens, then ``b - a``, then the
rest. Its quantifiers are possessive, so the match never goes back and needs no
stack, however long the text is. Everything is a built-in Spark expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: a token is a word and what separates it from the one before,
# or white space at the end of the text.
_TOKEN = r"(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++|[\x20\x09-\x0D]++)"


@dataclass(frozen=True)
class Rates:
    """Percent of documents that are cut, and percent of those with the suffix first."""

    cut: int = 50
    suffix_first: int = 80


@dataclass(frozen=True)
class Marks:
    """Marks before prefix, suffix and middle; texts that contain one stay whole.

    No mark may share its last characters with the start of a mark."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend on the seed and the id alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _quoted(mark: str) -> str:
    return mark.replace("\\", "\\\\").replace("$", "\\$")


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42,
                   rates: Rates = Rates(), marks: Marks = Marks()) -> DataFrame:
    """One row per document: its id, ``text``, number of tokens ``n``, ``form``
    (``plain``, ``psm`` for prefix first or ``spm`` for suffix first), the
    rewritten ``output``, and the length of prefix and middle in code points
    (NULL if plain).

    NULL counts as empty, and empty texts are plain. The same id is always cut
    at the same places, so repeated rows give equal results and a task that runs
    again changes nothing; a NULL id draws like an empty one. Texts may have any
    length. Other columns are ignored.
    """
    base = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    drawn = base.select("*", F.regexp_count("text", F.lit(_TOKEN)).cast("long").alias("n"),
                        *[h.alias(f"_h{i}") for i, h in enumerate(_draws("_id", seed), 1)])
    first, second = F.col("_h1") % (F.col("n") + 1), F.col("_h2") % (F.col("n") + 1)
    whole = (F.col("text") == "") | (F.col("_h3") % 100 >= rates.cut)
    for mark in (marks.prefix, marks.suffix, marks.middle):
        whole = whole | F.contains("text", F.lit(mark))
    formed = drawn.select(
        "_id", "text", "n", F.least(first, second).alias("_a"), F.abs(first - second).alias("_b"),
        F.when(whole, "plain").when(F.col("_h4") % 100 < rates.suffix_first, "spm").otherwise("psm").alias("form"))
    pattern = F.format_string(f"(?s)\\A({_TOKEN}{{%d}}+)({_TOKEN}{{%d}}+)(.*+)", "_a", "_b")
    p, s, m = map(_quoted, (marks.prefix, marks.suffix, marks.middle))
    written = formed.withColumn(
        "output", F.when(F.col("form") == "psm", F.regexp_replace("text", pattern, F.lit(f"{p}$1{s}$3{m}$2")))
        .when(F.col("form") == "spm", F.regexp_replace("text", pattern, F.lit(f"{s}$3{p}$1{m}$2")))
        .otherwise(F.col("text")))
    parts = _parts(F.col("form"), F.col("output"), marks)
    return written.select(F.col("_id").alias(id_col), "text", "n", "form", "output",
                          F.length(parts["prefix"]).cast("long").alias("prefix_chars"),
                          F.length(parts["middle"]).cast("long").alias("middle_chars"))


def _parts(form: Column, output: Column, marks: Marks) -> dict[str, Column]:
    """Prefix, middle and suffix of rewritten texts; NULL where the text is plain."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    cut = form != "plain"
    return {
        "prefix": F.when(cut, F.when(form == "psm", between(marks.prefix, marks.suffix))
                         .otherwise(between(marks.prefix, marks.middle))),
        "middle": F.when(cut, F.substring_index(output, marks.middle, -1)),
        "suffix": F.when(cut, F.when(form == "psm", between(marks.suffix, marks.middle))
                         .otherwise(between(marks.suffix, marks.prefix))),
    }


def restored(form: Column, output: Column, marks: Marks = Marks()) -> Column:
    """The original text, from the rewritten one and its form alone."""
    parts = _parts(form, output, marks)
    return F.when(form == "plain", output).otherwise(F.concat(parts["prefix"], parts["middle"], parts["suffix"]))
