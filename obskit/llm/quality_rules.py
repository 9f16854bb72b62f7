"""Judge documents by rules that vote, weighted by how far each rule can be trusted.

Each rule looks at one measure of the text and votes good or bad, or abstains. No labels are
needed: expectation-maximisation over the counts of all vote patterns estimates how often each
rule votes each way on good and on bad documents, and from that the probability that a document
is good. Everything that touches rows is DataFrame functions; the driver handles only the counts of
vote patterns, of which there are at most 3 to the number of rules."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from obskit.session import stored

_SPACE = r"[\x20\x09-\x0D]+"
_WINDOW = 5
#: A document stays if it is good with at least this probability.
LEAST = 0.5
#: How much the starting belief about a rule counts, against all documents.
BELIEF = 0.25


@dataclass(frozen=True)
class Rule:
    """Bad from `bad` on, good up to `good`, no vote in between.

    `mistakes` is the largest share of good documents on which it votes bad. One bad vote of a rule with few
    mistakes is enough to drop a document; that of a careless rule can be outvoted."""

    name: str
    measure: str
    good: float
    bad: float
    mistakes: float = 0.01


#: `measure` is an SQL expression over the text's measures.
RULES = (
    Rule("too short", "-n_words", -30, -9.5),
    Rule("odd word length", "abs(word_chars / nullif(n_words, 0) - 7)", 3.5, 6, mistakes=0.03),
    Rule("symbols in place of words", "n_symbols / nullif(n_words, 0)", 0.05, 0.25, mistakes=0.001),
    Rule("lines repeated", "n_dup_lines / nullif(n_lines, 0)", 0.3, 0.5),
    Rule("phrases repeated", "n_repeat_words / nullif(n_words, 0)", 0.15, 0.2),
    Rule("capitals throughout", "n_capitals / nullif(word_chars, 0)", 0.15, 0.4),
    Rule("shouting", "n_exclamations / nullif(n_words, 0)", 0.05, 0.3, mistakes=0.03),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def measures(text: Column) -> Column:
    """A struct of counts; a null text counts as empty.

    n_words and word_chars (code points in words), n_symbols, n_lines (with a word), n_dup_lines
    (equal to an earlier one), n_repeat_words (in five-word windows that occur twice or more),
    n_capitals and n_exclamations."""
    text = F.coalesce(text, F.lit(""))
    without = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    in_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated(w).alias("n_repeat_words")))
    in_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    counts = F.struct(in_words.alias("w"), in_lines.alias("l"), F.length(text).alias("all"), without(_SPACE).alias("word_chars"))
    return let(counts, lambda c: F.struct(
        c.w.n_words.alias("n_words"), c.word_chars.cast("long").alias("word_chars"),
        (c["all"] - without(r"[#*$%&|<>]+")).cast("long").alias("n_symbols"),
        c.l.n_lines.alias("n_lines"), c.l.n_dup_lines.alias("n_dup_lines"), c.w.n_repeat_words.alias("n_repeat_words"),
        (c["all"] - without(r"\p{Lu}+")).cast("long").alias("n_capitals"), (c["all"] - without("!+")).cast("long").alias("n_exclamations")))


def _repeated(words: Column) -> Column:
    """The number of words in windows that occur twice or more."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    windows = lambda h: F.transform(F.sequence(F.lit(0), F.size(h) - _WINDOW), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(_WINDOW)]))

    def covered(window: Column) -> Column:
        placed = F.sort_array(F.transform(window, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda s: F.filter(s, lambda x, i: F.coalesce(F.get(s, i - 1).h == x.h, F.lit(False)) | F.coalesce(F.get(s, i + 1).h == x.h, F.lit(False))))
        starts = F.sort_array(F.transform(again, lambda x: x.i))
        begin = F.struct(F.lit(-_WINDOW).alias("last"), F.lit(0).cast("long").alias("n"))
        step = lambda a, i: F.struct(i.alias("last"), (a.n + F.least(F.lit(_WINDOW), i - a.last)).alias("n"))
        return F.aggregate(starts, begin, step, lambda a: a.n)

    none = F.lit(0).cast("long")
    repeats = lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), none).otherwise(covered(w))
    return F.when(F.size(words) <= _WINDOW, none).otherwise(let(let(hashes, windows), repeats))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Texts that no vote can save."""
    return (n_words < 10) | (100 * n_repeat_words > 20 * n_words)


def votes(of: Callable[[str], Column]) -> Column:
    """One digit for each rule: 0 bad, 1 no vote, 2 good. A text without words gets no vote."""
    def vote(rule: Rule) -> Column:
        value = of(rule.measure)
        return F.when(value >= rule.bad, "0").when(value <= rule.good, "2").otherwise("1")

    return F.concat(*map(vote, RULES))


def estimate(patterns: dict[str, int], rounds: int = 100) -> tuple[float, list[list[tuple[float, float]]]]:
    """The share of good documents, and for each rule and vote its share among bad and good ones.

    Each rule keeps some of the belief it starts with, so that it can't turn round on a corpus in
    which nearly all documents are alike."""
    beliefs = [[(0.25, rule.mistakes), (0.1, 0.1 - rule.mistakes), (0.65, 0.9)] for rule in RULES]
    total = max(1, sum(patterns.values()))
    weight = BELIEF * total + 1
    share, rates = 0.8, [list(belief) for belief in beliefs]
    for _ in range(rounds):
        good = {p: _posterior(p, share, rates) for p in patterns}
        sides = [sum(n * (1 - good[p]) for p, n in patterns.items()), sum(n * good[p] for p, n in patterns.items())]
        share = (sides[1] + 0.8 * weight) / (total + weight) if patterns else share
        for j in range(len(RULES)):
            seen = [[weight * beliefs[j][v][y] for y in (0, 1)] for v in range(3)]
            for p, n in patterns.items():
                seen[int(p[j])][0] += n * (1 - good[p])
                seen[int(p[j])][1] += n * good[p]
            rates[j] = [(seen[v][0] / (sides[0] + weight), seen[v][1] / (sides[1] + weight)) for v in range(3)]
            rates[j][0] = (rates[j][0][0], min(RULES[j].mistakes, rates[j][0][1]))
    return share, rates


def _evidence(rates: tuple[float, float]) -> float:
    return math.log(rates[1] / rates[0])


def _posterior(pattern: str, share: float, rates: list[list[tuple[float, float]]]) -> float:
    odds = math.log(share / (1 - share)) + sum(_evidence(rates[j][int(v)]) for j, v in enumerate(pattern))
    return 1 / (1 + math.exp(-odds))


def probability(pattern: Column, share: float, rates: list[list[tuple[float, float]]]) -> Column:
    """The probability that a document with these votes is good."""
    odds = F.lit(math.log(share / (1 - share)))
    for j, rule in enumerate(rates):
        vote = F.substring(pattern, j + 1, 1)
        odds += F.when(vote == "0", _evidence(rule[0])).when(vote == "1", _evidence(rule[1])).otherwise(_evidence(rule[2]))
    return 1 / (1 + F.exp(-odds))


def judge_documents(docs: DataFrame) -> DataFrame:
    """`doc_id`, all measures, `base_failed`, `good` (the probability) and `kept`, one row per document.

    Null and empty texts have no words and fail. Repeated rows are judged each time; other columns
    are ignored. An empty table gives no rows."""
    measured = stored(docs.select("doc_id", F.explode(F.array(measures(F.col("text")))).alias("m")).select("doc_id", "m.*"), "measures")
    pattern = votes(F.expr)
    found = estimate({r["pattern"]: r["count"] for r in measured.groupBy(pattern.alias("pattern")).count().collect()})
    judged = measured.withColumn("base_failed", base_failed(F.col("n_words"), F.col("n_repeat_words"))).withColumn("good", probability(pattern, *found))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("good") >= LEAST))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows, with all their columns, that `judge_documents` would keep."""
    name = "measures"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    measured = docs.withColumn(name, F.explode(F.array(measures(F.col("text")))))
    fields = measured.select(f"{name}.*")
    found = estimate({r["pattern"]: r["count"] for r in fields.groupBy(votes(F.expr).alias("pattern")).count().collect()})
    inside = {c: F.col(name)[c] for c in fields.columns}
    pattern = votes(lambda sql: F.expr(_qualified(sql, name, fields.columns)))
    passed = ~base_failed(inside["n_words"], inside["n_repeat_words"]) & (probability(pattern, *found) >= LEAST)
    return measured.where(passed).drop(name)


def _qualified(sql: str, struct: str, fields: list[str]) -> str:
    for field in sorted(fields, key=len, reverse=True):
        sql = sql.replace(field, f"`{struct}`.{field}")
    return sql
