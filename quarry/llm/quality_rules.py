"""Document quality from many weak rules instead of one all-must-pass filter.

Every rule looks at one measure of a text and votes to keep it, votes to
reject it, or abstains.  No rule is trusted as such: expectation
maximisation (Dawid and Skene, 1979) estimates from the votes of all
documents how reliable each rule is for good and for bad documents, and a
document is kept when its posterior probability of being good is high
enough.  Votes are counted per combination, of which there are at most
3 ** rules, so the fit reads a table of fixed size however large the corpus.

Null and empty texts have no words: all measures are 0, they fail the basic
check and are not kept.  An empty table gives an empty result.  Every row is
judged by itself, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import let, words

SYMBOLS = r"[#*$%&|<>]"
MARKS = r"[\p{P}\p{S}]"
MIN_WORDS = 50
MAX_REPEATED_SHARE = 0.5

KEEP, ABSTAIN, REJECT = 1, 0, -1


def _repeated_words(w: Column) -> Column:
    """Words inside a 3-word window that occurs at least twice in the text.

    Each window becomes its 64-bit hash and its position.  After sorting, equal
    windows are neighbours.
    """

    def covered(keys: Column) -> Column:
        equal_next = F.filter(
            F.sequence(F.lit(0), F.size(keys) - 2), lambda i: F.get(keys, i)["hash"] == F.get(keys, i + 1)["hash"]
        )
        position = lambda i: F.get(keys, i)["at"]
        starts = let(
            equal_next, lambda x: F.array_union(F.transform(x, position), F.transform(x, lambda i: position(i + 1)))
        )
        return let(
            starts,
            lambda at: F.size(
                F.array_union(F.array_union(at, F.transform(at, lambda p: p + 1)), F.transform(at, lambda p: p + 2))
            ),
        )

    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.struct(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")),
    )
    return F.when(F.size(w) < 4, F.lit(0)).otherwise(let(F.sort_array(windows), covered))


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one long column for each measure that the rules vote on.

    Columns of ``docs`` with the names of measures are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            F.size(F.array_distinct(w)).alias("n_distinct_words"),
            _repeated_words(w).alias("n_repeat_words"),
        )

    def of_lines(x: Column) -> Column:
        return F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"))

    measured = docs.withColumns({"__w": let(words(whole), of_words), "__l": let(lines, of_lines)})
    return measured.withColumns(
        {
            "n_words": F.col("__w.n_words").cast("long"),
            "word_chars": F.col("__w.word_chars").cast("long"),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)).cast("long"),
            "n_lines": F.col("__l.n_lines").cast("long"),
            "n_dup_lines": F.col("__l.n_dup_lines").cast("long"),
            "n_repeat_words": F.col("__w.n_repeat_words").cast("long"),
            "n_distinct_words": F.col("__w.n_distinct_words").cast("long"),
            "n_marks": F.regexp_count(whole, F.lit(MARKS)).cast("long"),
            "n_capital_pairs": F.regexp_count(whole, F.lit(r"\p{Lu}{2}")).cast("long"),
        }
    ).drop("__w", "__l")


@dataclass(frozen=True)
class Rule:
    """Votes on ``share``: reject above ``reject_over``, keep up to ``keep_to``, abstain between."""

    name: str
    share: Column
    keep_to: float
    reject_over: float

    def vote(self) -> Column:
        return (
            F.when(self.share > self.reject_over, REJECT).when(self.share <= self.keep_to, KEEP).otherwise(ABSTAIN).cast("int")
        )


def default_rules() -> list[Rule]:
    per = lambda part, whole: F.col(part) / F.greatest(F.col(whole), F.lit(1))
    return [
        Rule("symbols", per("n_symbols", "n_words"), 0.02, 0.15),
        Rule("marks", per("n_marks", "n_words"), 0.3, 0.45),
        Rule("capitals", 2 * per("n_capital_pairs", "word_chars"), 0.05, 0.3),
        Rule("repeated_words", per("n_repeat_words", "n_words"), 0.15, 0.4),
        Rule("repeated_lines", per("n_dup_lines", "n_lines"), 0.2, 0.5),
        # Distinct words grow about as the root of the text's length.
        Rule("few_words", F.sqrt(F.greatest("n_words", F.lit(1))) / F.greatest("n_distinct_words", F.lit(1)), 0.25, 0.5),
    ]


@dataclass
class VoteModel:
    """Class shares and, for each rule, how often either class draws each vote."""

    rules: list[str]
    good_share: float
    odds: list[dict[int, float]]  # per rule and vote: log P(vote | good, voted) - log P(vote | bad, voted)
    accuracy: dict[str, float] = field(default_factory=dict)

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a document with these votes is good."""
        total = F.lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, odds in zip(votes, self.odds):
            total = total + F.when(vote == KEEP, odds[KEEP]).when(vote == REJECT, odds[REJECT]).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: list[str], rounds: int = 200, smoothing: float = 1.0) -> VoteModel:
    """Expectation maximisation over counted vote combinations.

    It starts from the cautious reading, bad if any rule rejects, and ends
    after ``rounds`` or when the class share no longer moves.  ``smoothing``
    documents are added to every vote of every rule, so an empty table or a
    vote that never occurs leaves finite odds.  An abstention says nothing.
    """
    good = [0.05 if REJECT in votes else 0.95 for votes, _ in patterns]
    share, table = 0.5, []
    for _ in range(rounds):
        n_good = sum(g * n for g, (_, n) in zip(good, patterns))
        n_all = sum(n for _, n in patterns)
        before, share = share, (n_good + smoothing) / (n_all + 2 * smoothing)
        table = []
        for j in range(len(rules)):
            of = {v: [smoothing, smoothing] for v in (KEEP, REJECT)}
            for g, (votes, n) in zip(good, patterns):
                if votes[j] != ABSTAIN:
                    of[votes[j]][0] += g * n
                    of[votes[j]][1] += (1 - g) * n
            sums = [of[KEEP][c] + of[REJECT][c] for c in (0, 1)]
            table.append({v: (x[0] / sums[0], x[1] / sums[1]) for v, x in of.items()})
        prior = math.log(share / (1 - share))
        odds = [{v: math.log(a / b) for v, (a, b) in t.items()} | {ABSTAIN: 0.0} for t in table]
        good = [1 / (1 + math.exp(-(prior + sum(o[v] for o, v in zip(odds, votes))))) for votes, _ in patterns]
        if abs(share - before) < 1e-9:
            break
    accuracy = {}
    for name, t in zip(rules, table):
        right = share * t[KEEP][0] + (1 - share) * t[REJECT][1]
        wrong = share * t[REJECT][0] + (1 - share) * t[KEEP][1]
        accuracy[name] = right / (right + wrong)
    return VoteModel(rules, share, odds, accuracy)


def judge(measured: DataFrame, rules: list[Rule] | None = None, keep_from: float = 0.5) -> DataFrame:
    """Add ``base_failed``, the posterior ``quality`` and the verdict ``kept``.

    ``measured`` comes from :func:`with_measures`.  It is read twice, once to
    count the votes and once to judge, so pass a written table when the
    measures are costly.  ``base_failed`` marks texts that are too short or
    mostly repetition; these are never kept.
    """
    rules = rules or default_rules()
    votes = [r.vote().alias(f"v{i}") for i, r in enumerate(rules)]
    names = [f"v{i}" for i in range(len(rules))]
    counted = measured.select(*votes).groupBy(*names).count().collect()  # at most 3 ** rules rows
    model = fit_votes(sorted((tuple(row[:-1]), row[-1]) for row in counted), [r.name for r in rules])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    return measured.withColumns(
        {"base_failed": failed, "quality": model.posterior([r.vote() for r in rules])}
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= keep_from))
