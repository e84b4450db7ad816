"""Personal data in texts: patterns propose spans, checks and nearby words decide.

All work is done by SQL functions. A pattern splits a text into what it matches and what
lies between; running sums over both give the matches' places. Patterns use possessive
repeats, which never try again what they have read, so long runs of digits or letters
cost no more than their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIGITS = "regexp_replace(value, '[^0-9]', '')"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
#: Doubling every second digit from the right, the digit sums must add up to a multiple of 10.
LUHN = f"""aggregate(sequence(1, length({DIGITS})), 0, (sum, i) -> sum + CASE
    WHEN i % 2 = 1 THEN int(substr({DIGITS}, -i, 1))
    ELSE 2 * int(substr({DIGITS}, -i, 1)) - IF(int(substr({DIGITS}, -i, 1)) > 4, 9, 0) END) % 10 = 0"""
#: With the first four characters moved to the end and letters read as 10 to 35, the number leaves 1 when divided by 97.
MOD_97 = """aggregate(split(concat(substr(replace(value, ' ', ''), 5), left(replace(value, ' ', ''), 4)), ''), 0, (rest, c) -> CASE
    WHEN c = '' THEN rest
    WHEN c BETWEEN '0' AND '9' THEN (10 * rest + int(c)) % 97
    ELSE (100 * rest + ascii(c) - 55) % 97 END) = 1"""


#: How many characters the account numbers of each country have.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Numbers of their country's length, so that a word behind them stays out; else as many groups as follow."""
    rest = lambda n: rf"(?:\x20?[A-Z0-9]{{{n}}})" if n else ""
    known = [rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}{rest(n % 4)}" for n, codes in ACCOUNT_LENGTHS.items()]
    other = r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?<![A-Za-z0-9])(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


class Kind(NamedTuple):
    name: str
    pattern: str
    #: A cheap condition without which the pattern can't match.
    needs: str
    #: Whether a match is valid.
    valid: str
    #: The score of a valid match, and words near it that raise the score by a half.
    score: float
    words: str


#: Spans with a score of 0.5 or more count.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')",
        "true",
        0.9,
        "mail|contact",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        "numbers AND contains(text, '.')",
        rf"value RLIKE r'^{OCTET}(?:\.{OCTET}){{3}}$'",
        0.6,
        "ip|address|host|server",
    ),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "numbers", f"length({DIGITS}) BETWEEN 14 AND 19 AND {LUHN}", 0.8, "card|visa|credit|pay"),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "numbers AND contains(text, '+')",
        f"length({DIGITS}) BETWEEN 10 AND 15",
        0.7,
        "phone|call|tel|mobile",
    ),
    Kind(
        "iban",
        _account_pattern(),
        "numbers",
        MOD_97,
        0.9,
        "iban|account|bank",
    ),
    Kind(
        "ssn",
        r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
        "numbers AND contains(text, '-')",
        "true",
        0.3,
        "ssn|social security",
    ),
)
#: How many characters before and after a match are searched for its words.
BEFORE, AFTER = 60, 30
#: Matches with at most so many characters between them form a list; words near one count for those behind it.
LISTED = 5


def _near(kind: Kind):
    """For each match, whether one of the kind's words is near it in the text; empty if the text has none."""
    # A character can take two places, so the look back may span twice as many.
    before = rf"(?<=(\A.{{0,{2 * BEFORE - 1}}}|.{{{BEFORE}}}))"
    pattern = F.lit(rf"(?s)(?={kind.pattern}){before}{kind.pattern}(?=(.{{0,{AFTER}}}))")
    around = F.arrays_zip(*(F.regexp_extract_all("text", pattern, F.lit(i)).alias(c) for i, c in ((1, "before"), (2, "after"))))
    near = F.transform(around, lambda x: F.lower(F.concat_ws("\n", x["before"], x["after"])).rlike(kind.words))
    return F.when(F.lower("text").rlike(kind.words), near).otherwise(F.array().cast("array<boolean>"))


def _matches(number: int, kind: Kind):
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("value"),
        F.split("text", kind.pattern, -1).alias("gap"),
        _near(kind).alias("near"),
    )
    row = lambda x, i: F.struct(
        F.lit(number).alias("kind"),
        i.alias("n"),
        x["value"].alias("value"),
        F.char_length(x["gap"]).alias("gap"),
        F.coalesce(x["near"], F.lit(False)).alias("near"),
    )
    found = F.filter(F.transform(found, row), lambda x: x["value"].isNotNull())
    return F.when(F.expr(kind.needs), found).otherwise(F.array())


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find personal data in every document: ``id`` and ``spans``.

    ``spans`` is an array of (``start``, ``kind``, ``end``, ``name``, ``score``), by start
    and then in the order of ``KINDS``; places count characters from 0, ends are exclusive.
    Matches of one kind don't overlap, and one that fails its check is dropped without
    another try. Null and empty texts have no spans. Each row is a document of its own,
    also where ids are null or repeated.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    rows = rows.withColumn("numbers", F.col("text").rlike("[0-9]"))
    found = rows.select("row", "id", F.explode_outer(F.concat(*(_matches(i, k) for i, k in enumerate(KINDS)))).alias("m"))
    found = found.select("row", "id", "m.*").repartition("row")
    found = found.withColumn("list", F.expr(f"sum(IF(gap > {LISTED}, 1, 0)) OVER (PARTITION BY row, kind ORDER BY n)"))
    found = found.withColumn("near", F.expr("max(near) OVER (PARTITION BY row, kind, list ORDER BY n)"))
    end = "sum(gap + char_length(value)) OVER (PARTITION BY row, kind ORDER BY n)"
    cases = lambda part: "CASE kind " + " ".join(f"WHEN {i} THEN {part(k)}" for i, k in enumerate(KINDS)) + " END"
    score = f"least({cases(lambda k: f'{k.score}D')} + IF(near, 0.5D, 0D), 1D)"
    found = found.select(
        "row", "id", "kind", "value", F.expr(end).alias("end"), F.expr(cases(lambda k: k.valid)).alias("valid"), F.expr(score).alias("score")
    )
    name = cases(lambda k: f"'{k.name}'")
    span = f"struct(end - char_length(value) AS start, kind, end, {name} AS name, score)"
    return found.groupBy("row", "id").agg(F.expr(f"array_sort(collect_list(CASE WHEN valid AND score >= 0.5 THEN {span} END))").alias("spans")).drop("row")
