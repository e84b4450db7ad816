"""Near copies of lines across documents, by SQL functions alone.

Lines are compared without case and punctuation. Equal lines share a hash, however short
they are. Others are compared if they share a run of four words among the few that stand
for each line: the runs with the smallest hashes, so that like lines choose alike. Short
lines are listed under all their runs, and under those that leave out a word, since one
changed word would break most of them. An edit distance over the whole lines decides on
each link; where few words differ, a distance over words shows that it is small enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casecurve.llm.components import connected_groups, links_in_lists
from casecurve.llm.storage import stored

#: Lines with a fifth of their words replaced share one of their 12 runs in 97 of 100 cases.
RUNS = 12
#: Lines of up to so many words are listed under all their runs.
SHORT = 12
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def document_lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line: ``id`` of its document, ``line`` number from 0, and ``plain`` text to compare by."""
    plain = F.regexp_replace(F.lower(F.col(text_column).cast("string")), r"[\s\p{Punct}&&[^\n]]++", " ")
    lines = documents.select(F.col(id_column).cast("long").alias("id"), F.posexplode(F.split(plain, "\n")).alias("line", "plain"))
    return lines.select("id", "line", F.trim("plain").alias("plain"))


def _words(line: str):
    """A line's words; scripts without spaces give pairs of characters."""
    # Between two such characters, the second is put in once more with a space.
    paired = F.regexp_replace(line, f"(?<={UNSPACED})(?=({UNSPACED}))", "$1 ")
    return F.split(F.when(F.octet_length(line) < 2 * F.char_length(line), F.col(line)).otherwise(paired), " ")


def _signatures(lines: DataFrame, least_characters: int) -> DataFrame:
    """Every line without its text: its hash ``node``, length ``n`` and the ``tokens`` of the runs that stand for it.

    Lines of fewer than ``least_characters`` have no tokens.
    """
    place = ["id", "line", "node", "n"]
    lines = lines.withColumn("n", F.char_length("plain"))
    hashes = lines.select(*place, F.when(F.col("n") >= least_characters, _words("plain")).alias("words"))
    hashes = hashes.select(*place, F.transform("words", lambda w: F.xxhash64(w)).alias("words"))

    def runs(*places: int):
        """Runs of the words at these places from each start; a line too short for one is a run itself."""
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - places[-1] - 1, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*(F.get("words", i + k) for k in places)))

    gaps = [runs(*(k for k in range(5) if k != left_out)) for left_out in (1, 2, 3)]
    few = F.slice(F.sort_array(F.array_distinct(runs(0, 1, 2, 3))), 1, RUNS)
    tokens = F.when(F.size("words") <= SHORT, F.array_distinct(F.concat(runs(0, 1, 2, 3), *gaps))).otherwise(few)
    return hashes.select(*place, F.when(F.col("words").isNotNull(), tokens).alias("tokens"))


def _coded(lines: DataFrame) -> DataFrame:
    """Adds each line's length ``n``, its words as one character each (``code``) and the length of its ``longest`` word."""
    lines = lines.withColumn("words", _words("plain"))
    # 53,248 characters from U+0100 on, all of which stand alone in UTF-16.
    digits = F.transform("words", lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(0xD000)) + 0x100), 4, "0"))
    code = F.decode(F.unhex(F.array_join(digits, "")), "UTF-16BE")
    longest = F.array_max(F.transform("words", lambda w: F.char_length(w)))
    return lines.select("node", "plain", F.struct(F.char_length("plain").alias("n"), code.alias("code"), longest.alias("longest")).alias("about"))


def _linked(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of lines whose edit distance leaves ``percent`` of the longer one.

    A changed word costs no more edits than the longest one has characters, and a space. So
    a few changed words settle it at a fraction of the cost. Lines that have less than a third
    of their words in common, in order, share a run by chance and aren't worth an edit distance.
    Only the pairs in between are compared by their whole texts.
    """

    def beside(pairs: DataFrame, column: str) -> DataFrame:
        for c in "ab":
            pairs = pairs.join(texts.select(F.col("node").alias(c), F.col(column).alias(f"{column}_{c}")), c)
        return pairs

    words = lambda limit: F.expr(f"levenshtein(about_a.code, about_b.code, CAST({limit} AS INT)) >= 0")
    most = F.expr(f"CAST((100 - {percent}) * greatest(about_a.n, about_b.n) DIV 100 AS INT)").alias("most")
    pairs = beside(pairs, "about").select("*", most)
    few = words("most DIV (greatest(about_a.longest, about_b.longest) + 1)")
    some = words("2 * greatest(char_length(about_a.code), char_length(about_b.code)) DIV 3")
    state = F.when(few, "linked").when(some, "open").alias("state")
    pairs = stored(pairs.select("a", "b", "most", state).where("state IS NOT NULL"), "likely")
    compared = beside(pairs.where("state = 'open'"), "plain").where("levenshtein(plain_a, plain_b, most) >= 0")
    return pairs.where("state = 'linked'").select("a", "b").union(compared.select("a", "b"))


def duplicate_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80, least_characters: int = 20
) -> DataFrame:
    """Group near copies of lines and keep the first of each group.

    Returns a row per line that has more than spaces and punctuation: ``id``, ``line`` (its
    number in the document), ``group_id`` and ``kept``. Equal lines are always linked; others
    of at least ``least_characters`` are when their edit distance leaves at least ``percent``
    of the longer one. The first line is that with the smallest id, then number.

    Null texts and rows without an id are left out. Rows that share an id are read as one
    document whose lines may repeat.
    """
    texts = document_lines(documents, id_column, text_column).where("id IS NOT NULL AND plain <> ''")
    texts = texts.withColumn("node", F.xxhash64("plain"))
    lines = stored(_signatures(texts, least_characters), "lines")
    signatures = lines.where("tokens IS NOT NULL").groupBy("node").agg(F.min("n").alias("n"), F.any_value("tokens").alias("tokens"))
    postings = signatures.select(F.explode("tokens").alias("token"), "node", "n")
    # Most runs occur in one line only. Counting beside the rows finds them in a single shuffle.
    postings = postings.withColumn("members", F.count("*").over(Window.partitionBy("token"))).where("members > 1")
    postings = stored(postings.select("token", "node", F.struct("n").alias("info")), "shared-runs")
    # Only lines that share a run are ever compared, so no others are kept with their texts.
    active = stored(postings.select("node").distinct(), "active")
    texts = texts.join(active, "node", "left_semi").groupBy("node").agg(F.min("plain").alias("plain"))
    texts = stored(_coded(texts), "texts")
    alike = lambda a, b: f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n)"
    groups = connected_groups(links_in_lists(postings, alike, lambda pairs: _linked(stored(pairs, "pairs"), texts, percent)))
    placed = lines.select("id", "line", "node").join(groups, "node", "left")
    placed = stored(placed.select("id", "line", F.coalesce("component", "node").alias("group_id")), "placed-lines")
    first = placed.groupBy("group_id").agg(F.min("id").alias("first_id"))
    first = placed.join(first, "group_id").where("id = first_id").groupBy("group_id", "first_id").agg(F.min("line").alias("first_line"))
    kept = F.expr("id = first_id AND line = first_line")
    return placed.join(first, "group_id").select("id", "line", "group_id", kept.alias("kept"))


def without_duplicate_lines(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The documents without the lines that repeat earlier ones; all columns stay.

    A document that consists of such lines alone is left out; all others keep their order
    of lines. Rows that share an id lose the same line numbers.
    """
    dropped = duplicate_lines(documents, id_column, text_column, **options).where("NOT kept")
    dropped = dropped.groupBy("id").agg(F.collect_set("line").alias("lines"))
    row = documents.select(F.struct("*").alias("row"), F.col(id_column).cast("long").alias("id"))
    joined = row.join(dropped, "id", "left")
    text = F.col("row")[text_column]
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("lines", i))
    joined = joined.withColumn("left", F.when(F.col("lines").isNull(), text).otherwise(F.concat_ws("\n", left)))
    joined = joined.where(F.col("lines").isNull() | F.col("left").rlike(r"[^\s\p{Punct}]"))
    return joined.select(*(F.col("left").alias(c) if c == text_column else F.col("row")[c].alias(c) for c in documents.columns))
