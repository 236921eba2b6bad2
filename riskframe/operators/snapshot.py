"""Each customer's latest event and what went before it, without ordering anybody's events."""

from __future__ import annotations

import datetime
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, exact_amount
from riskframe.operators.timeline import DEFAULT_PERIODS
from riskframe.session import cut_lineage


def latest_activity(
    events: DataFrame, as_of: datetime.datetime, delivery: str = "delivery", periods: Mapping[str, int] = DEFAULT_PERIODS
) -> DataFrame:
    """One row per customer: its latest event up to ``as_of``, with the activity strictly before that event's time.

    Of events at the same time the one with the largest number is taken, of its copies the one with the
    largest ``delivery``. ``time_diff`` is the seconds since the customer's last earlier event, 0 if there is none;
    ``cnt_<p>``, ``sum_<p>`` and ``mean_<p>`` cover the period ``p`` before the event, both ends left out.
    Repeated rows count each time. Rows without a time, or after ``as_of``, are ignored.

    A customer's rows are only summed, and partly so before the shuffle, so one with a large share of them does no harm.
    """
    c, t, amount = schema.CUSTOMER, schema.TIME, F.col(schema.AMOUNT)
    known = events.where(F.col(t) <= F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    # Stored, so that Spark knows its size and can split the join for a busy customer.
    last = cut_lineage(known.groupBy(c).agg(F.max(t).alias("_last")))
    order = F.struct(schema.EVENT, delivery)
    newest = known.join(last, c).where(F.col(t) == F.col("_last")).groupBy(c).agg(F.max_by(F.struct(*events.columns), order).alias("_event"))

    ago = epoch_seconds("_last") - epoch_seconds(t)
    sums = [F.min("_ago").alias("time_diff")]
    for name, length in periods.items():
        inside = F.col("_ago") < length
        sums += [
            F.count_if(inside).alias(f"cnt_{name}"),
            F.sum(F.when(inside, exact_amount(amount))).cast("double").alias(f"sum_{name}"),
            F.count(F.when(inside, amount)).alias(f"_with_amount_{name}"),
        ]
    earlier = known.select(c, t, schema.AMOUNT).join(last, c).where(F.col(t) < F.col("_last"))
    before = earlier.select(c, schema.AMOUNT, ago.alias("_ago")).groupBy(c).agg(*sums)

    zero = lambda name, kind: F.coalesce(F.col(name), F.lit(0).cast(kind)).alias(name)
    out = [zero("time_diff", "long")]
    for name in periods:
        # Null where no amount is known, as a division by zero would be an error.
        mean = F.when(F.col(f"_with_amount_{name}") > 0, F.col(f"sum_{name}") / F.col(f"_with_amount_{name}"))
        out += [zero(f"cnt_{name}", "long"), zero(f"sum_{name}", "double"), mean.alias(f"mean_{name}")]
    return newest.join(before, c, "left").select("_event.*", *out)
