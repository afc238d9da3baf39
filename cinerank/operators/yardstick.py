"""How well averages known beforehand would have predicted each rating."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.time import year_month

DAY = 86400


def earlier_mean(ratings: DataFrame, *keys: str) -> DataFrame:
    """The mean score of all strictly earlier ratings with the same ``keys``: (*keys, timestamp, mean), null for the first.

    Ratings are added up per second, then per day.  A running total goes over the days of a key and another over the
    seconds of each of its days, so no window holds more than a day's seconds, however many ratings a key has.
    """
    sums = [F.sum("total").alias("total"), F.sum("n").alias("n")]
    seconds = ratings.groupBy(*keys, "timestamp").agg(F.sum("score").alias("total"), F.count(F.lit(1)).alias("n")).withColumn(
        "day", F.floor(F.col("timestamp") / DAY))

    def before(partition: list[str], order: str, name: str):
        w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(w), F.lit(0)).alias(f"{name}_{c}") for c in ("total", "n")]

    days = seconds.groupBy(*keys, "day").agg(*sums).select(*keys, "day", *before(list(keys), "day", "days"))
    inside = seconds.select(*keys, "day", "timestamp", *before([*keys, "day"], "timestamp", "day"))
    return inside.join(days, [*keys, "day"]).select(
        *keys, "timestamp", F.try_divide(F.col("days_total") + F.col("day_total"), F.col("days_n") + F.col("day_n")).alias("mean"))


def rating_yardstick(ratings: DataFrame) -> DataFrame:
    """Monthly error of three predictions from earlier ratings alone: (yearmonth, method, judged, rmse).

    The methods are the mean of the film ('film'), of the user ('user') and of all ratings ('overall').  Only ratings whose
    film and user both have earlier ones are judged, so all methods judge the same; repeated rows count each time.
    """
    film, user, overall = (earlier_mean(ratings, *keys).withColumnRenamed("mean", name).filter(F.col(name).isNotNull())
                           for name, keys in (("film", ["mid"]), ("user", ["uid"]), ("overall", [])))
    judged = ratings.join(film, ["mid", "timestamp"]).join(user, ["uid", "timestamp"]).join(overall, "timestamp")
    methods = ("film", "user", "overall")
    errors = judged.groupBy(year_month(F.col("timestamp")).alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("judged"), *[F.sqrt(F.avg(F.pow(F.col(m) - F.col("score"), 2))).alias(m) for m in methods])
    return errors.select("yearmonth", "judged", F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"), F.col(m).alias("rmse")) for m in methods])).alias("m")).select(
        "yearmonth", "m.method", "judged", "m.rmse")
