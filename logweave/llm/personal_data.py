"""Finding and masking personal data with DataFrame expressions only.

Regular expressions propose spans, checks on their digits confirm them (value
ranges, lengths, the Luhn and mod-97 checksums), and words shortly before a
span raise its score. Emails, addresses, cards and phone numbers that pass
their checks always count. Bank accounts must pass their checksum; numbers
that could be anything, such as tax ids and keys, count only where a word
before them says what they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.common import text_of

#: Characters before a span in which context words count.
CONTEXT = 40
#: Items whose results are gathered together.
STRETCH = 256
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _let(value: Column, then) -> Column:
    """``then(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), then)[0]


def _gathered(items: Column, start: Column, kind: str, step) -> Column:
    """An array of what ``step(state, item)`` adds for each item: it returns the next state and an array.

    An array is copied whenever it grows, so results are gathered in short
    stretches: a text with very many spans costs little more for each.
    """
    state, made = (lambda acc: acc["state"]), (lambda acc: acc["made"])
    pair = lambda s, m: F.struct(s.alias("state"), m.alias("made"))

    def one(acc: Column, item: Column) -> Column:
        after, added = step(state(acc), item)
        return pair(after, F.concat(made(acc), added))

    def stretch(acc: Column, part: Column) -> Column:
        inner = F.aggregate(part, pair(state(acc), F.array().cast(kind)), one)
        return _let(inner, lambda done: pair(state(done), F.concat(made(acc), F.array(made(done)))))

    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(STRETCH)), lambda at: F.slice(items, at, STRETCH))
    return F.flatten(F.aggregate(parts, pair(start, F.array().cast(f"array<{kind}>")), stretch, made))


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn checksum."""
    figures = F.transform(F.split(F.reverse(digits), ""), lambda d: F.when(d == "", F.lit(0)).otherwise(d.cast("int")))
    weighed = F.transform(figures, lambda d, i: F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d))
    return F.aggregate(weighed, F.lit(0), lambda a, d: a + d) % 10 == 0


def iban_valid(account: Column) -> Column:
    """Whether an account number (letters in capitals, no spaces) leaves 1 by mod 97."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    value = lambda c: F.when(c.rlike("^[0-9]$"), F.ascii(c) - 48).when(c == "", F.lit(0)).otherwise(F.ascii(c) - 55)
    step = lambda rest, c: F.when(c == "", rest).otherwise((rest * F.when(c.rlike("^[0-9]$"), F.lit(10)).otherwise(F.lit(100)) + value(c)) % 97)
    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``pattern`` finds spans without overlap from left to right; quantifiers
    that can't give back without failing are possessive, and a match begins only
    where a run of its first characters or the rest of one after the last match does,
    so long runs cost linear time. ``hint`` must occur in a text for the pattern to be tried.
    ``score`` plus 0.4 for a ``context`` word has to reach 0.5.
    """

    name: str
    pattern: str
    hint: str
    confirm: str
    context: str
    score: float


OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", "", "mail|contact|write to", 0.6),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]\\.[0-9]", "octets", "ip|address|host|server|client", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9][\\x20-]?[0-9]", "card", "card|visa|mastercard|amex|credit|debit|payment", 0.6),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "\\+[0-9]", "phone", "phone|tel|call|mobile|fax|whatsapp", 0.6),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}", "iban", "iban|account|bank|transfer", 0.6),
    Kind("tax_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]", "", "ssn|social security|tax|taxpayer", 0.2),
    Kind("key", r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+(?![A-Za-z0-9_])", "[A-Za-z0-9_]{20}", "", "token|secret|password|passwd|api.?key|access.?key|credential", 0.2),
)
#: Kinds that count wherever their checks pass.
BASE = ("email", "ip", "card", "phone")


def _confirmed(kind: Kind, found: Column) -> Column:
    if kind.confirm == "octets":
        return found.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind.confirm == "card":
        return _let(_digits(found), lambda d: F.length(d).between(12, 19) & luhn_valid(F.substring(d, 1, 19)))
    if kind.confirm == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind.confirm == "iban":
        return _let(F.regexp_replace(found, " ", ""), lambda a: F.length(a).between(15, 34) & iban_valid(a))
    return F.lit(True)


def _spans_of(text: Column, kind: Kind, rank: int) -> Column:
    """The spans of one kind. Matches and the pieces of text between them alternate, which gives their places."""
    pattern = F.lit(kind.pattern)
    both = F.struct(F.split(text, kind.pattern, -1).alias("gaps"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))

    def placed(s: Column) -> Column:
        pairs = F.zip_with(F.slice(s["gaps"], 1, F.size(s["found"])), s["found"], lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
        none = F.array().cast(SPAN)

        def step(done: Column, pair: Column) -> tuple[Column, Column]:
            start = done["at"] + F.length(pair["gap"])
            end = start + F.length(pair["found"])
            before = F.right(F.concat(done["tail"], pair["gap"]), F.lit(CONTEXT))
            score = F.lit(kind.score) + F.when(F.lower(before).rlike(rf"(?<![a-z])(?:{kind.context})"), 0.4).otherwise(0.0)
            span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), score.alias("score"))
            good = _confirmed(kind, pair["found"]) & (score >= 0.5)
            state = F.struct(end.alias("at"), F.right(F.concat(before, pair["found"]), F.lit(CONTEXT)).alias("tail"))
            return state, F.when(good, F.array(span)).otherwise(none)

        return _let(pairs, lambda p: _gathered(p, F.struct(F.lit(0).alias("at"), F.lit("").alias("tail")), SPAN, step))

    return F.when(text.rlike(kind.hint), _let(both, placed)).otherwise(F.array().cast(SPAN))


def personal_spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """All spans of personal data in a text without nulls, as ``SPAN`` describes.

    They are ordered by start, then by kind as listed; places count code
    points from 0, the end exclusive. Spans of different kinds may overlap.
    """
    return F.array_sort(F.concat(*[_spans_of(text, kind, k) for k, kind in enumerate(kinds)]))


def _once(rows: DataFrame, kept: list[str], **columns: Column) -> DataFrame:
    """``rows`` with columns behind a generator of one row, so that later uses don't evaluate them again."""
    made = F.explode(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return rows.select(*kept, made.alias("made")).select(*kept, "made.*")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, empty where there are none.

    A null text counts as empty; repeated rows give the same row each.
    """
    texts = docs.select("doc_id", text_of(docs).alias("text"))
    return _once(texts, ["doc_id"], spans=personal_spans(F.col("text")))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Columns stay as given; ``n_chars``, if there is one, is counted anew for
    changed texts. Of overlapping spans the first is named and the rest of the
    others removed. Null texts stay null.
    """
    if "text" not in docs.columns:
        raise ValueError("docs has no column text")
    rows = _once(docs.select(F.struct("*").alias("row"), text_of(docs).alias("text")), ["row", "text"], spans=personal_spans(F.col("text")))

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        gap = F.substring(F.col("text"), at + 1, span["start"] - at)
        fresh = F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, fresh).otherwise(F.array().cast("array<string>"))

    rest = F.substring(F.col("text"), F.array_max(F.transform("spans", lambda s: s["end"])) + 1, F.length("text"))
    masked = F.concat(F.array_join(_gathered(F.col("spans"), F.lit(0), "array<string>", step), ""), rest)
    rows = _once(rows, ["row"], masked=F.when(F.size("spans") > 0, masked))
    changed = {"text": F.coalesce("masked", "row.text"), "n_chars": F.coalesce(F.length("masked"), "row.n_chars") if "n_chars" in docs.columns else None}
    return rows.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns])
