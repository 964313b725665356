"""A quality classifier learnt from preferences between documents (Bradley-Terry).

A good document is preferred to a poor one. The score is linear in the features of
a text, and the chance that one document is preferred is the logistic function of
the difference of scores, so the weights come from a logistic regression without
intercept on feature differences of pairs. The threshold is the quantile of the
training documents' scores at their share of poor ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktally.functions.frames import number_rows
from stocktally.llm.columns import SPACE_RUN, let
from stocktally.session import materialize

# Character classes removed one after the other; their shares of the text are features.
CLASSES = ["\\p{Ll}+", SPACE_RUN, "\\p{Lu}+", "[.,]+", "[|]+", "[#*$%&]+", "!+", "\\p{N}+"]


@dataclass(frozen=True)
class RankingModel:
    """Weights of the features, and the score at which a document counts as good."""

    weights: tuple[float, ...]
    threshold: float

    def raw_score(self, features: Column) -> Column:
        terms = F.zip_with(features, F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        return F.aggregate(terms, F.lit(0.0), lambda total, term: total + term)

    def score(self, features: Column) -> Column:
        """From 0 to 1; 0.5 at the threshold."""
        return 1 / (1 + F.exp(self.threshold - self.raw_score(features)))


def text_features(text: Column) -> Column:
    """Features of a whole text, each between 0 and about 2; a NULL text is an empty one."""

    def root_share(part: Column, whole: Column) -> Column:
        # The square root spreads small shares, where poor texts begin to differ.
        return F.sqrt(F.greatest(F.lit(0.0), part / F.greatest(whole, F.lit(1))))

    def shares(rest: Column, whole: Column, left: list[str], seen: list[Column]) -> Column:
        if not left:
            return F.array(*seen, root_share(F.length(rest), whole))
        return let(F.regexp_replace(rest, left[0], ""), lambda less: shares(
            less, whole, left[1:], [*seen, root_share(F.length(rest) - F.length(less), whole)]))

    def words_and_lines(body: Column) -> Column:
        def of_words(found: Column) -> Column:
            # Texts that say the same again have few distinct words for their length.
            return F.array(root_share(F.size(found) - F.size(F.array_distinct(found)), F.size(found)),
                           F.log1p(F.size(found)) / 10,
                           F.log1p(F.length(body) / F.size(found)) / 4)

        def of_lines(lines: Column) -> Column:
            return F.array(root_share(F.size(lines) - F.size(F.array_distinct(lines)), F.size(lines)))

        return F.concat(let(F.split(body, SPACE_RUN), of_words), let(F.split(body, "\n"), of_lines))

    return let(F.coalesce(text, F.lit("")), lambda body: F.concat(
        shares(body, F.length(body), CLASSES, []), words_and_lines(body)))


def _quantiles(scores: DataFrame, shares: list[float], rows: int) -> list[float]:
    """Exact quantiles of the ``rows`` values in ``score``, interpolated between neighbours; only those reach the driver.

    Sorting by ``id`` too deals the equal scores of copies over several tasks.
    """
    places = [share * (rows - 1) for share in shares]
    wanted = {at for place in places for at in (math.floor(place), math.ceil(place))}
    ranked = number_rows(scores, [F.col("score"), F.col("id")], "place").filter(F.col("place").isin([at + 1 for at in wanted]))
    found = {row["place"] - 1: row["score"] for row in ranked.collect()}
    return [found[math.floor(place)] + (place % 1) * (found[math.ceil(place)] - found[math.floor(place)]) for place in places]


def learn_ranking(labelled: DataFrame, partners: int = 4, regularisation: float = 1e-4) -> RankingModel:
    """Learn from all rows (id, features, label); label 1 is preferred to label 0.

    Each document meets ``partners`` of the other label on average, those of the rarer label more.
    Without both labels every score is 0.5.
    """
    labelled = materialize(labelled.filter("label in (0, 1)"), "labelled")
    sizes = {row["label"]: row["count"] for row in labelled.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return RankingModel((), 0.0)
    # Both sides are dealt into as many groups as the smaller one has rows; a group's members are compared.
    groups = min(sizes.values())
    turns = F.explode(F.sequence(F.lit(0), F.lit(partners - 1))).alias("turn")
    dealt = labelled.select("features", "label", "id", turns).withColumn(
        "group", F.pmod(F.xxhash64("id", "turn"), F.lit(groups)))
    good = dealt.filter("label = 1").select("turn", "group", F.col("features").alias("good"))
    poor = dealt.filter("label = 0").select("turn", "group", F.col("features").alias("poor"), "id")
    difference = F.zip_with("good", "poor", lambda a, b: a - b)
    # Half of the pairs are turned round, so that both outcomes occur.
    sign = F.when(F.pmod(F.xxhash64("id", "good"), F.lit(2)) == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
    pairs = (good.join(poor, ["turn", "group"]).withColumn("sign", sign)
             .select(array_to_vector(F.transform(difference, lambda d: d * F.col("sign"))).alias("features"),
                     F.greatest("sign", F.lit(0.0)).alias("label")))
    pairs = materialize(pairs, "preference-pairs")
    if pairs.select("label").distinct().count() < 2:
        return RankingModel((), 0.0)
    fitted = LogisticRegression(fitIntercept=False, regParam=regularisation, maxIter=100).fit(pairs)
    model = RankingModel(tuple(float(w) for w in fitted.coefficients), 0.0)
    rows = sum(sizes.values())
    around = [max(0.0, sizes[0] / rows - 0.002), min(1.0, sizes[0] / rows + 0.002)]
    low, high = _quantiles(labelled.select("id", model.raw_score(F.col("features")).alias("score")), around, rows)
    return RankingModel(model.weights, (low + high) / 2)


def rank_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, text: str = "text",
                 identity: str = "doc_id", label: str = "quality") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every row.

    ``labels`` holds ``identity`` and ``label`` (1 good, 0 poor; others are ignored);
    ``learn_from`` is a condition on ``identity`` that says which may be learnt from.
    Only the text is an input of the score. NULL and empty texts get the score of an
    empty text, repeated rows equal scores, an empty table an empty result. Columns
    named score, predicted or features are replaced.
    """
    scored = materialize(docs.drop("score", "predicted", "features")
                         .withColumn("features", text_features(F.col(text))).drop(text), "text-features")
    known = labels.filter(learn_from).select(F.col(identity).alias("id"), F.col(label).alias("label"))
    model = learn_ranking(scored.select(F.col(identity).alias("id"), "features").join(known, "id"))
    return (scored.withColumn("score", model.score(F.col("features")) if model.weights else F.lit(0.5))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("features"))
