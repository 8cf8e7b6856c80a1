"""Finding secrets, and the other parts of the credentials that they belong to.

A credential has up to three parts: who (an access identifier), the proof (a secret) and where
(an endpoint). Some patterns are telling by themselves and always reported. Others, such as a user
name, a URL or 40 random characters, are weak: they count only where a complementary part stands
close by in the same paragraph. That is decided by an interval join on the matches.

Everything is built-in SQL functions. Only matches are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    expr,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from starsift.bounded import broadcast_if_small
from starsift.llm.frames import select_id_and_text, stored, deduplicate_by_doc_id

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class CredentialPattern:
    """A kind of match. Matches of one kind are leftmost and don't overlap.

    A text without any of the ``hints`` cannot match and is not searched. A match that does not
    contain ``valid`` is dropped, after it has used up its stretch of the text.
    """

    kind: str
    role: str
    pattern: str
    hints: tuple[str, ...] = ()
    valid: str = ""
    weak: bool = False


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
_PASSWORD_PREFIX = "(?i)(password|passwd|secret|token|api_?key)" + _ASSIGNMENT

CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        f"{_PASSWORD_PREFIX}({_VALUE_CHAR}+)",
        (":", "="),
        valid=f"^{_PASSWORD_PREFIX}{_VALUE_CHAR}{{6}}",
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}", ("AKIA",)),
    CredentialPattern("hex", SECRET, "[0-9a-f]{24,}"),
    CredentialPattern(
        "account",
        IDENTIFIER,
        rf"(?i)(?<![a-z])(?:user(?:_?name|_?id)?|uid|login|account|client_?id|key_?id){_ASSIGNMENT}[\w.@+-]+",
        (":", "="),
        weak=True,
    ),
    CredentialPattern(
        "passcode",
        SECRET,
        rf"""(?i)(?<![a-z])(?:(?:pwd|pass|passphrase|pin){_ASSIGNMENT}|{_PASSWORD_PREFIX}(?!{_VALUE_CHAR}{{6}}))[^\s"',;]{{3,}}""",
        (":", "="),
        weak=True,
    ),
    CredentialPattern(
        "userinfo", SECRET, r"(?<=://)[^\s/:@]*+:[^\s/@]++(?=@)", ("://",), weak=True
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        "[A-Za-z0-9+/_-]{32,}={0,2}",
        valid="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        weak=True,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        r"""(?i)(?<![a-z0-9+])[a-z][a-z0-9+]*+://[^\s"'<>]+""",
        ("://",),
        weak=True,
    ),
    CredentialPattern(
        "server",
        ENDPOINT,
        rf"(?i)(?<![a-z])(?:host(?:name)?|server|endpoint){_ASSIGNMENT}[\w.:/-]+",
        (":", "="),
        weak=True,
    ),
)
BASE_KINDS = tuple(part.kind for part in CREDENTIAL_PATTERNS if not part.weak)

_PARAGRAPH_BREAK = CredentialPattern("break", "", r"\n[ \t\r]*+\n", ("\n",))


def _extract_matches(part: CredentialPattern) -> Column:
    matches = regexp_extract_all("text", lit(part.pattern), 0)
    if not part.hints:
        return matches
    hinted = greatest(lit(False), *(col("text").contains(hint) for hint in part.hints))
    return when(hinted, matches).otherwise(array())


def _relative_match_offsets(order: int, part: CredentialPattern) -> Column:
    """Each match's size and its distance from the end of the previous one.

    SQL has no function for the positions of all matches, but splitting gives what lies between.
    """
    matches = col(part.kind)

    def step(pair: Column, number: Column) -> Column:
        return struct(
            lit(order).alias("order"),
            number.alias("number"),
            length(pair["before"]).alias("skipped"),
            length(pair["match"]).alias("size"),
            pair["match"].rlike(part.valid).alias("valid"),
        )

    before = F.slice(split("text", part.pattern), 1, F.size(matches))
    pairs = arrays_zip(matches.alias("match"), before.alias("before"))
    return when(F.size(matches) > 0, transform(pairs, step)).otherwise(array())


def _find_candidates(texts: DataFrame) -> DataFrame:
    """``(doc_id, scope, order, start, end)`` of all valid matches; ``order`` is the place in ``PARTS``."""
    found = texts.select(
        "*", *(_extract_matches(part).alias(part.kind) for part in CREDENTIAL_PATTERNS)
    )
    has_weak = (
        greatest(*(F.size(part.kind) for part in CREDENTIAL_PATTERNS if part.weak)) > 0
    )
    found = found.withColumn(
        _PARAGRAPH_BREAK.kind,
        when(has_weak, _extract_matches(_PARAGRAPH_BREAK)).otherwise(array()),
    )
    steps = concat(
        *(
            _relative_match_offsets(order, part)
            for order, part in enumerate((*CREDENTIAL_PATTERNS, _PARAGRAPH_BREAK))
        )
    )
    end = F.sum(expr("skipped + size")).over(
        Window.partitionBy("doc_id", "order").orderBy("number")
    )
    is_break = col("order") == len(CREDENTIAL_PATTERNS)
    return (
        found.select("doc_id", inline(steps))
        .repartition("doc_id")
        .withColumn("end", end.cast("int"))
        .withColumn(
            "scope",
            count_if(is_break).over(Window.partitionBy("doc_id").orderBy("end")),
        )
        .filter(col("valid") & ~is_break)
        .selectExpr("doc_id", "scope", "order", "end - size start", "end")
    )


def _filter_by_proximity(candidates: DataFrame, reach: int) -> DataFrame:
    """All telling matches, and the weak ones within ``reach`` of a complementary part of their scope.

    Secrets complement identifiers and endpoints, and the other way round. The join is on cells as
    wide as the reach. A cell's parts are summed up by their outermost bounds, which is exact
    because only one end of a widened interval can fall into a cell, so no pairs are formed.
    """

    def cells(first: str, last: str) -> Column:
        return expr(
            f"explode(sequence(greatest({first}, 0) div {reach}, ({last}) div {reach}))"
        )

    is_weak = col("order").isin(
        [order for order, part in enumerate(CREDENTIAL_PATTERNS) if part.weak]
    )
    is_secret = col("order").isin(
        [order for order, part in enumerate(CREDENTIAL_PATTERNS) if part.role == SECRET]
    )
    offered = (
        candidates.withColumns({"secret": is_secret, "cell": cells("start", "end")})
        .groupBy("doc_id", "scope", "secret", "cell")
        .agg(F.min("start").alias("earliest"), F.max("end").alias("latest"))
    )
    confirmed = (
        candidates.filter(is_weak)
        .withColumns(
            {"secret": ~is_secret, "cell": cells(f"start - {reach}", f"end + {reach}")}
        )
        .join(offered, ["doc_id", "scope", "secret", "cell"])
        .filter(f"earliest <= end + {reach} AND latest >= start - {reach}")
        .select(*candidates.columns)
        .distinct()
    )
    return candidates.filter(~is_weak).unionByName(confirmed)


def _find_spans(texts: DataFrame, reach: int) -> DataFrame:
    """``(doc_id, spans)`` for the documents with a finding."""
    if reach < 1:
        raise ValueError("reach must be positive.")
    kinds = array(*(lit(part.kind) for part in CREDENTIAL_PATTERNS))

    def named(span: Column) -> Column:
        return struct(
            kinds[span["order"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    in_order = sort_array(collect_list(struct("start", "order", "end")))
    reported = _filter_by_proximity(
        stored(_find_candidates(texts), "credential-parts"), reach
    )
    return reported.groupBy("doc_id").agg(transform(in_order, named).alias("spans"))


def find_credentials(docs: DataFrame, reach: int = MAX_LINK_DISTANCE) -> DataFrame:
    """``(doc_id, spans)`` for every document, with spans of ``(kind, start, end)``.

    Positions count code points from 0, and ends are exclusive. Spans are ordered by start and then
    as in ``PARTS``; those of different kinds may overlap. Parts are linked if at most ``reach``
    code points and no blank line lie between them. Null and empty texts have no spans, and long
    ones are searched whole. Rows without an id are left out, rows that share one are one document
    (see ``unique_documents``), and other columns are ignored.
    """
    texts = select_id_and_text(deduplicate_by_doc_id(docs))
    found = texts.select("doc_id").join(_find_spans(texts, reach), "doc_id", "left")
    return found.withColumn("spans", coalesce("spans", array()))


def _unredacted_ranges(spans: DataFrame) -> DataFrame:
    """Per document, the stretches ``(first, stop)`` around its spans; the last has no stop."""
    earlier = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    tail = "struct(max(end) first, int(NULL) stop)"
    return (
        spans.selectExpr("doc_id", "inline(spans)")
        .withColumn("covered", F.max("end").over(earlier))
        .withColumn(
            "stretch",
            expr(
                "if(covered >= start, NULL, struct(coalesce(covered, 0) first, start stop))"
            ),
        )
        .groupBy(col("doc_id").alias("found_id"))
        .agg(expr(f"array_append(sort_array(collect_list(stretch)), {tail}) stretches"))
    )


def redact_credentials(
    docs: DataFrame, placeholder: str = PLACEHOLDER, reach: int = MAX_LINK_DISTANCE
) -> DataFrame:
    """The documents, with all their columns, and each run of spans in ``text`` replaced by ``placeholder``.

    Texts without a finding, null ones too, are unchanged. Ids are treated as in ``find_credentials``.
    """
    docs = deduplicate_by_doc_id(docs)
    kept = broadcast_if_small(
        _unredacted_ranges(_find_spans(select_id_and_text(docs), reach))
    )

    # In UTF-32 a position is reached without walking the text from its start for every span.
    def pieces(wide: Column) -> Column:
        def piece(stretch: Column) -> Column:
            size = coalesce(4 * stretch["stop"], length(wide)) - 4 * stretch["first"]
            # The byte order mark keeps one in the text from being taken for it.
            marked = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(wide, 4 * stretch["first"] + 1, size),
            )
            return decode(marked, "UTF-32")

        return transform(kept["stretches"], piece)

    redacted = array_join(
        transform(array(encode("text", "UTF-32")), pieces)[0], placeholder
    )
    joined = docs.join(kept, col("doc_id") == kept["found_id"], "left")
    text = when(kept["found_id"].isNull(), col("text")).otherwise(redacted)
    return joined.withColumn("text", text).drop(kept["found_id"], kept["stretches"])
