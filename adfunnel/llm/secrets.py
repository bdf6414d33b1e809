"""Credentials in texts, judged by who else has them.

The same string in the texts of many owners is an example that everybody
copies; a random-looking string that a single owner has is probably live. Every
text is scanned for candidates once; their hashes are then counted over the
whole corpus by distinct repositories and owners, and the counts decide.
"""

from __future__ import annotations

import re
from hashlib import md5, sha256

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.common import map_rows, stored
from adfunnel.operators.joins import broadcast_if_bounded

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "bearer")
# From so many owners on, a string is an example.
EXAMPLE_OWNERS = 3

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
# Long strings with no cue before them; they count only where one owner has them.
_BEARER = re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{24,}(?![A-Za-z0-9_-])")

Found = tuple[str, int, int, str]


def looks_random(value: str) -> bool:
    """Whether a string has digits, letters and many different characters."""
    digits = sum(c.isdigit() for c in value)
    return 0 < digits < len(value) and len(set(value)) >= min(10, len(value) // 2 + 2)


def find_candidates(text: str | None) -> list[Found]:
    """(kind, start, end, secret value) of all candidates in ``text``, in code
    points, the end exclusive, by start. NULL and empty texts have none."""
    if not text:
        return []
    found = [("assign", *m.span(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)]
    covered = sorted((s, e) for _, s, e, _ in found)
    for m in _BEARER.finditer(text):
        mixed = re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])
        if mixed and looks_random(m[0]) and not any(s < m.end() and m.start() < e for s, e in covered):
            found.append(("bearer", *m.span(), m[0]))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def listed(found: list[Found]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in found)


def _scanned(docs: DataFrame, id_col: str, text_col: str, owner: str, repository: str) -> DataFrame:
    """Candidates of every text, without the texts, with a number for each row."""
    def make():
        def row(doc, text, owner, repository):
            found = find_candidates(text)
            base = [f for f in found if f[0] != "bearer"]
            counts = [sum(f[0] == k for f in base) for k in KINDS[:3]]
            candidates = [(kind, start, end, xxhash.xxh3_64_intdigest(value) - 2**63, looks_random(value))
                          for kind, start, end, value in found]
            digest = md5(text.encode()).hexdigest() if found else None
            return (doc, owner, repository, digest, *counts,
                    sha256(listed(base).encode()).hexdigest(),
                    [dict(zip(("kind", "start", "end", "value", "random"), c)) for c in candidates])
        return row

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = map_rows(
        docs.select(F.col(id_col), text_col, F.col(owner).cast("string"), F.col(repository).cast("string")), make,
        f"{id_col} {kind}, owner string, repository string, text_digest string, n_assign long, n_access long, "
        "n_hex long, base_sha256 string, "
        "found array<struct<kind:string,start:long,end:long,value:long,random:boolean>>")
    return stored(scanned.withColumn("row", F.monotonically_increasing_id()))


def _judged(scanned: DataFrame, example_owners: int) -> DataFrame:
    """Every candidate with the distinct repositories and owners of its value.

    Counting goes by value, owner and repository first, so that a string in a
    third of all texts is summed up before it meets in one task."""
    one = scanned.select("row", "text_digest", "owner", "repository", F.explode("found").alias("c")).select(
        "row", "text_digest", "owner", "repository", "c.*")
    spread = (one.groupBy("value", "owner", "repository").agg(F.lit(1).alias("n"))
              .groupBy("value", "owner").agg(F.sum("n").alias("n"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("n").alias("n_repositories")))
    return one.join(broadcast_if_bounded(spread), "value").withColumn(
        "live", F.col("random") & (F.col("n_owners") < example_owners))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str = "source",
                 repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: counts of the base kinds, a digest of the base
    spans, all spans as text, and how many candidates look live or are examples.

    Strings without a cue (``bearer``) are among the spans only if they look
    live. NULL and empty texts have no spans, repeated rows are judged one by
    one, and rows without an owner count as one owner.
    """
    scanned = _scanned(docs, id_col, text_col, owner, repository)
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    shown = (F.col("kind") != "bearer") | F.col("live")
    span = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    found = _judged(scanned, example_owners).groupBy("row").agg(
        F.sort_array(F.collect_list(F.when(shown, span))).alias("spans"),
        F.count_if("live").alias("n_live"),
        F.count_if(F.col("n_owners") >= example_owners).alias("n_examples"))
    none = F.lit(0).cast("long")
    return scanned.join(found, "row", "left").select(
        id_col, "n_assign", "n_access", "n_hex", "base_sha256",
        F.coalesce(F.array_join("spans.span", ","), F.lit("")).alias("spans"),
        F.coalesce("n_live", none).alias("n_live"), F.coalesce("n_examples", none).alias("n_examples"))


def redact_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner: str = "source",
                   repository: str = "doc_id", example_owners: int = EXAMPLE_OWNERS,
                   mark: str = "[secret]") -> DataFrame:
    """``docs`` with every live-looking credential replaced by ``mark``.

    All rows and columns stay, and texts without live credentials are unchanged.
    """
    live = (_judged(_scanned(docs, id_col, text_col, owner, repository), example_owners).where("live")
            .select("text_digest", F.col("start").cast("int"), F.col("end").cast("int")).distinct()
            .groupBy("text_digest").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("live_spans")))
    text = F.col("text_before")

    def cut(done, span):
        between = F.substr(text, done["end"] + 1, span["start"] - done["end"])
        return F.struct(
            F.when(span["start"] >= done["end"], F.concat(done["text"], between, F.lit(mark)))
            .otherwise(done["text"]).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"))

    redacted = F.aggregate(
        "live_spans", F.struct(F.lit("").alias("text"), F.lit(0).alias("end")), cut,
        lambda done: F.concat(done["text"], F.substr(text, done["end"] + 1)))
    own = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own"),
                      F.col(text_col).alias("text_before"))
    joined = own.join(broadcast_if_bounded(live), F.md5("text_before") == F.col("text_digest"), "left")
    changed = F.when(F.col("live_spans").isNotNull(), redacted).otherwise(text)
    return joined.select(*[changed.alias(c) if c == text_col else F.col("own")[c].alias(c) for c in docs.columns])
