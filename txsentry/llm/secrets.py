"""Secrets in texts, with the parts of a credential linked to each other.

A credential has up to three parts: who (access identifier), proof (secret) and where
(endpoint). Some parts are telling by themselves. Others, such as a user name or 40 random
characters, mean little alone and are reported only where a complementary part lies within
the same scope. The parts of all documents are joined by windows over their places, so the
work grows with the parts and not with their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txsentry.llm.spans import as_text, with_matches

_SET = r"""["']?\x20*[:=]\x20*["']?"""
_KEYWORDS = f"(?i)(?:password|passwd|secret|token|api_?key){_SET}"
#: Pattern of each kind and a literal that all its matches hold.
PATTERNS = {
    "assign": (f"{_KEYWORDS}[A-Za-z0-9+/_.=-]++", None),
    "access": ("AKIA[A-Z0-9]++", "AKIA"),
    "hex": ("(?<![0-9a-f])[0-9a-f]{16,}+", None),
    "user": (rf"(?i)\b(?:user(?:_?name)?|login|client_?id|account_?id){_SET}[A-Za-z0-9@._-]{{3,}}+", None),
    "random": ("(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])", None),
    "endpoint": (r"https?://[A-Za-z0-9.-]++(?::[0-9]++)?", "://"),
}
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "random": "secret", "endpoint": "endpoint"}
#: Kinds that are reported without a partner.
STRONG = ("assign", "access", "hex")
#: Characters between two parts of one credential, at most; those of parts in between don't count.
SCOPE_CHARS = 400
LEAST_VALUE, LEAST_ACCESS = 12, 18


def _valid(kind: str, value: Column) -> Column:
    if kind == "assign":
        return F.length(F.regexp_replace(value, f"^{_KEYWORDS}", "")) >= LEAST_VALUE
    if kind == "access":
        return F.length(value) >= LEAST_ACCESS
    return value.rlike("[a-z]") & value.rlike("[A-Z]") & value.rlike("[0-9]") if kind == "random" else F.lit(True)


def _parts(kind: str, rank: int) -> Column:
    return F.transform(F.filter(F.col(kind), lambda m: _valid(kind, m["value"])), lambda m: F.struct(
        m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"),
        F.lit(ROLES[kind]).alias("role")))


def find_secrets(docs: DataFrame, scope_chars: int = SCOPE_CHARS) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array sorted by place.

    A span has ``start, rank, end, kind, partners``: the roles (identifier, secret, endpoint)
    of other parts within its scope. Weak identifiers need a secret in scope, weak secrets an
    identifier, endpoints both. Places count code points, the end is exclusive. A null text
    counts as empty; repeated rows stay repeated.
    """
    found = with_matches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), PATTERNS)
    parts = [_parts(kind, rank) for rank, kind in enumerate(PATTERNS)]
    rows = found.select("doc_id", "text_hash", F.posexplode_outer(F.concat(*parts)).alias("nth", "part")).select("doc_id", "text_hash", "nth", "part.*")
    # places on a scale where parts have no length, so that a long secret doesn't use up the scope
    text = Window.partitionBy("doc_id", "text_hash")
    earlier = text.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_gap", F.greatest(F.col("start") - F.coalesce(F.max("end").over(earlier), F.lit(0)), F.lit(0)))
    rows = rows.withColumn("_place", F.sum("_gap").over(text.orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, 0)))
    scope = text.orderBy("_place").rangeBetween(-scope_chars, scope_chars)
    near = {role: F.coalesce(F.max((F.col("role") == role).cast("int")).over(scope), F.lit(0)) for role in ("identifier", "secret", "endpoint")}
    rows = rows.withColumns({f"_{role}": seen for role, seen in near.items()})
    partners = F.array_compact(F.array(*(F.when((F.col(f"_{role}") == 1) & (F.col("role") != role), F.lit(role)) for role in near)))
    needed = (F.col("kind").isin(*STRONG) | (F.col("kind") == "user") & (F.col("_secret") == 1)
              | (F.col("kind") == "random") & (F.col("_identifier") == 1)
              | (F.col("kind") == "endpoint") & (F.col("_identifier") == 1) & (F.col("_secret") == 1))
    span = F.when(needed, F.struct("start", "rank", "end", "kind", partners.alias("partners")))
    repeats = F.count_if(F.coalesce("nth", F.lit(0)) == 0)  # each row of the table has one first part, or none at all
    found = rows.groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set(span)).alias("spans"), repeats.alias("repeats"))
    return found.select("doc_id", "spans", F.explode(F.sequence(F.lit(1), F.col("repeats").cast("int")))).drop("col")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of the strong kinds, and the places of all spans as text.

    ``base_sha256`` is the SHA-256 of the strong spans' places; ``n_linked`` counts spans with
    a complementary part in scope.
    """
    found = find_secrets(docs)
    return found.select(
        "doc_id", *(_count(kind).alias(f"n_{kind}") for kind in STRONG),
        F.sha2(as_text(F.filter("spans", lambda s: s["kind"].isin(*STRONG))), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: F.size(s["partners"]) > 0)).cast("long").alias("n_linked"))
