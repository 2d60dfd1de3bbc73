"""Personal data in texts, with DataFrame functions only.

Patterns propose spans.  Checksums (Luhn for payment cards, mod 97 for bank
accounts), digit counts and number ranges confirm them, and words standing
close before or after a span raise its score.  Quantifiers are possessive, so a text's
scan takes time in proportion to its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
BETWEEN = r"[^\p{L}\p{N}]{1,8}"  # parts the numbers of a list
ACCEPTED = 0.6


@dataclass(frozen=True)
class Kind:
    """``trigger`` is a cheap test that a text can hold the kind at all;
    ``check`` confirms a match; ``score`` is a confirmed match's score before
    ``context`` words, which add 0.4."""
    name: str
    trigger: str
    pattern: str
    check: str
    score: float
    context: str = ""


_DIGITS = "regexp_replace(found, '[^0-9]', '')"
_IBAN = "replace(found, ' ', '')"
_MOD_97 = (f"aggregate(split(concat(substring({_IBAN}, 5), left({_IBAN}, 4)), ''), 0L, (s, c) -> "
           "IF(c = '', s, IF(c >= 'A', (s * 100 + ascii(c) - 55) % 97, (s * 10 + ascii(c) - 48) % 97)))")

# The first four always stand when their check holds; the others need a high
# checksum score or context words.
KINDS = [
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         "true", 0.9),
    Kind("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         "forall(split(found, '[.]'), x -> length(ltrim('0', x)) <= 3 AND CAST(right(x, 3) AS INT) <= 255)", 0.7),
    Kind("card", "", r"[0-9](?:[ -]?[0-9])++",
         f"length({_DIGITS}) BETWEEN 12 AND 19 AND luhn_check({_DIGITS})", 0.9, "card|visa|credit|payment"),
    Kind("phone", "+", r"\+[0-9](?:[ ().-]*+[0-9])++",
         f"length({_DIGITS}) BETWEEN 9 AND 15", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         f"length({_IBAN}) BETWEEN 15 AND 34 AND {_MOD_97} = 1", 0.9, "iban|account|bank"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         "found NOT RLIKE '^(000|666|9)|-00-|-0000$'", 0.3, "ssn|social security"),
    Kind("secret", "", r"(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])",
         "found RLIKE '[a-f]' AND found RLIKE '[0-9]'", 0.3, "token|secret|password|api.?key"),
]
BASE = [k.name for k in KINDS[:4]]


def _near(kind: Kind) -> str:
    """Whether a context word stands within ``CONTEXT_CHARS`` before or after a
    match or the list it is in.  Other lists of the kind count as one character;
    thus half as many gaps as characters are enough."""
    if not kind.context:
        return "false"
    most = CONTEXT_CHARS // 2 + 1
    sides = [("right", f"slice(gaps, greatest(gap.at + 2 - {most}, 1), least(gap.at + 1, {most}))"),
             ("left", f"slice(gaps, gap.at + 2, {most})")]
    return " OR ".join(f"lower({side}(array_join(transform({gaps}, g -> {side}(g, {CONTEXT_CHARS})), ' '), {CONTEXT_CHARS})) "
                       f"RLIKE '{kind.context}'" for side, gaps in sides)


def _score(kind: Kind) -> str:
    """Score of a match ``found`` after ``gap``, one of ``gaps``; null if it is refused."""
    return f"CASE WHEN found IS NULL THEN NULL WHEN {kind.check} THEN {kind.score} + IF({_near(kind)}, 0.4, 0.0) END"


def _matches(kind: Kind, text: str, each: str) -> Column:
    """``each`` of (gap, found) for all matches of a kind, in order, ending with
    the text after the last one, whose ``found`` is null.  A gap has its ``text``
    and ``at``, the place in ``gaps`` of the text before its match's list.  Null
    for texts that cannot hold the kind."""
    pattern = kind.pattern.replace("\\", "\\\\").replace("'", "\\'")
    between = BETWEEN.replace("\\", "\\\\")
    test = f"contains({text}, '{kind.trigger}')" if kind.trigger else "true"
    if not kind.context:
        return F.expr(f"CASE WHEN {test} THEN zip_with(transform(split({text}, '{pattern}', -1), g -> struct(g AS text)), "
                      f"regexp_extract_all({text}, '{pattern}', 0), (gap, found) -> {each}) END")
    lists = f"(?:{pattern})(?:{between}(?:{pattern}))*+"
    members = (f"zip_with(transform(slice(split(list, '{pattern}', -1), 1, greatest(regexp_count(list, '{pattern}'), 1)), "
               "(g, i) -> struct(IF(i = 0, before.text, g) AS text, before.at AS at)), "
               f"regexp_extract_all(list, '{pattern}', 0), (gap, found) -> {each})")
    return F.expr(f"CASE WHEN {test} THEN flatten(transform(array(split({text}, '{lists}', -1)), gaps -> "
                  "zip_with(transform(gaps, (g, i) -> struct(g AS text, i AS at)), "
                  f"concat(regexp_extract_all({text}, '{lists}', 0), array('')), (before, list) -> {members}))[0]) END")


def find_spans(documents: DataFrame) -> DataFrame:
    """One row per input row: doc_id and spans, an array of (start, kind number,
    end, kind, score) ordered by start, then kind.

    Places are in characters, ends exclusive.  Null and empty texts have no
    spans.  Rows that share a doc_id are searched one by one.
    """
    found = [F.coalesce(_matches(
        kind, "text", f"struct({i} AS rank, '{kind.name}' AS kind, length(gap.text) AS gap, length(found) AS size, "
                      f"CAST({_score(kind)} AS DOUBLE) AS score)"),
        F.expr("CAST(array() AS array<struct<rank:int,kind:string,gap:int,size:int,score:double>>)"))
        for i, kind in enumerate(KINDS)]
    row = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(*found).alias("found"))
    order = Window.partitionBy("row", "rank").orderBy("i")
    placed = (row.select("row", "doc_id", F.posexplode_outer("found").alias("i", "found"))
              .select("row", "doc_id", "i", "found.*")
              .withColumn("end", F.sum(F.expr("CAST(gap + coalesce(size, 0) AS LONG)")).over(order)))
    base = ", ".join(f"'{name}'" for name in BASE)
    good = f"score IS NOT NULL AND (kind IN ({base}) OR score >= {ACCEPTED})"
    return (placed.groupBy("row", "doc_id")
            .agg(F.sort_array(F.collect_list(F.expr(
                f"CASE WHEN {good} THEN struct(`end` - size AS start, rank, `end`, kind, score) END"))).alias("spans"))
            .drop("row"))


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every accepted span of ``text`` replaced by its kind,
    such as ``[EMAIL]``.  Kinds are replaced one after another, phone numbers
    before cards.  Null texts stay null; other columns are untouched."""
    order = {"phone": 1, "ip": 2, "card": 3}
    for kind in sorted(KINDS, key=lambda k: order.get(k.name, 0 if k.name == "email" else 4)):
        least = 0 if kind.name in BASE else ACCEPTED
        each = (f"concat(gap.text, CASE WHEN found IS NULL THEN '' WHEN coalesce({_score(kind)}, -1) >= {least} "
                f"THEN '[{kind.name.upper()}]' ELSE found END)")
        documents = documents.withColumn("text", F.coalesce(F.array_join(_matches(kind, "text", each), ""), "text"))
    return documents
