"""The user summary after every delivered file, from what each file adds to it.

Records are read once.  What they add is kept in tables that merge by sums and
minima: people (by age and fruit), balances (by fruit and amount), levels (balances
in steps) and words (users that have a word as top word).  ``file_no`` numbers the files
in order of arrival.  ``line_no`` tells which record counts as the first, and is unique:
by default its place in all files (``place``).

The statistics after each file of a batch come out of one plan, whatever the number of
files.  All earlier files count as one, whose number is that of the last of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.money import balance_value
from orchard.operators import users as U
from orchard.operators import words as W
from orchard.operators.frequency import mode_lists, modes

LINE_BITS = 33
#: Balances far from all means in question are read in steps of this many units.
STEP = 16
STEPS = 1 << 50

PEOPLE_SUMS = ("users", "active", "posts", "with_balance", "balance", "active_with_balance", "active_balance")


def place(file_no: str = "file_no", line_no: str = "line_no") -> Column:
    """A record's place in all files: by file number, then by line."""
    return F.shiftleft(file_no, LINE_BITS) + F.col(line_no)


def people(records: DataFrame) -> DataFrame:
    """Counts and balance totals by file, age and fruit.  ``first`` and ``first_active``
    are the places of the first user and the first active one."""
    active, bal = F.coalesce(F.col("isActive"), F.lit(False)), F.col("bal")
    rows = records.withColumn("bal", balance_value("balance"))
    return rows.groupBy("file_no", "age", F.col("favoriteFruit").alias("fruit")).agg(
        F.count("*").alias("users"),
        F.count_if(active).alias("active"),
        F.sum("post_count").alias("posts"),
        F.count(bal).alias("with_balance"),
        F.sum(bal).alias("balance"),
        F.count(F.when(active, bal)).alias("active_with_balance"),
        F.sum(F.when(active, bal)).alias("active_balance"),
        F.min("line_no").alias("first"),
        F.min(F.when(active, F.col("line_no"))).alias("first_active"),
    )


def _step(amount: Column) -> Column:
    """The step of an amount.  The outermost ones hold everything beyond."""
    return F.greatest(F.lit(-STEPS), F.least(F.lit(STEPS), F.floor(amount / STEP))).cast("long")


def balances(records: DataFrame) -> DataFrame:
    """How many users of each file have an amount, by fruit."""
    rows = records.select("file_no", "line_no", F.col("favoriteFruit").alias("fruit"), balance_value("balance").alias("bal"))
    counts = rows.where("fruit IS NOT NULL AND bal IS NOT NULL").groupBy("file_no", "fruit", "bal", _step(F.col("bal")).alias("step"))
    return counts.agg(F.count("*").alias("users"), F.min("line_no").alias("first"))


def levels(amounts: DataFrame) -> DataFrame:
    """``balances`` by step instead of amount."""
    return amounts.groupBy("file_no", "fruit", "step").agg(F.sum("users").alias("users"), F.min("first").alias("first"))


def top_words(records: DataFrame) -> DataFrame:
    """How many users of each file have a word as a top word; ``first`` is the place of
    the first of them and ``first_rank`` the word's rank among that user's top words."""
    key = ("file_no", "line_no")
    counted = W.counted_by_user(W.by_user(records.select(*key, "posts"), key), key)
    return W.top_words_of(counted, key).groupBy("file_no", "word").agg(
        F.count("*").alias("users"), F.min("line_no").alias("first"), F.min_by("tie_rank", "line_no").alias("first_rank")
    )


def running_totals(changes: DataFrame, keys: list[str], sums: list[str], firsts: list[str], last: int, step: str = "file_no") -> DataFrame:
    """Running totals of each key after every ``step`` from its first to ``last``, those
    that don't change it, too: sums, and minima of ``firsts``."""
    by_step = Window.partitionBy(*keys).orderBy(step)
    so_far = by_step.rowsBetween(Window.unboundedPreceding, 0)
    totals = [*[F.sum(c).over(so_far).alias(c) for c in sums], *[F.min(c).over(so_far).alias(c) for c in firsts]]
    until = F.lead(step, 1, last + 1).over(by_step) - 1
    rows = changes.select(F.col(step).alias("since"), until.alias("until"), *keys, *totals)
    return rows.select(F.explode(F.sequence("since", "until")).alias(step), *keys, *sums, *firsts)


def _fruit_lists(counts: DataFrame, out: str) -> DataFrame:
    """The most common fruits after each file, first seen first."""
    tied = modes(counts.where("users > 0 AND fruit IS NOT NULL"), ["file_no"], [F.col("first")], "users")
    return mode_lists(tied, ["file_no"], "fruit", ["tie_rank"], out)


def _above_mean(amounts: DataFrame, means: DataFrame, last: int) -> DataFrame:
    """Users with more than the mean balance after each file, by fruit.

    Means sort amounts into classes (those above the same means), which are counted
    first.  An amount is above a mean if it is above the mean rounded down to
    ``floor``, since amounts have no more digits than that."""
    sorted_means = means.agg(F.array_sort(F.collect_set("floor"))).scalar()  # one value per file
    rank = F.size(F.filter("floors", lambda m: m < F.col("bal")))
    classes = amounts.withColumn("floors", sorted_means).withColumn("above", rank).where("above > 0")
    classes = classes.groupBy("file_no", "fruit", "above").agg(F.sum("users").alias("users"), F.min("first").alias("first"))
    totals = running_totals(classes, ["fruit", "above"], ["users"], ["first"], last)
    needed = means.select("file_no", F.array_position(sorted_means, F.col("floor")).alias("needed"))
    above = totals.join(F.broadcast(needed), "file_no").where("above >= needed")
    return above.groupBy("file_no", "fruit").agg(F.sum("users").alias("users"), F.min("first").alias("first"))


def _most_common_words(changes: DataFrame, files: DataFrame) -> DataFrame:
    """The words that are a top word of the most users after each file.

    Totals never fall, so the highest total so far is the highest now, and the words
    that ever reached it are those that have it."""
    so_far = Window.partitionBy("word").orderBy("file_no").rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(
        "file_no", "word", F.sum("users").over(so_far).alias("users"), F.min("first").over(so_far).alias("first"),
        F.min_by("first_rank", "first").over(so_far).alias("first_rank"),
    )
    highest = totals.groupBy("file_no").agg(F.max("users").alias("users"))
    up_to = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, 0)  # one row per file
    highest = files.select("file_no").join(highest, "file_no", "full").select("file_no", F.max("users").over(up_to).alias("users"))
    leading = totals.withColumnRenamed("file_no", "since").join(F.broadcast(highest), "users").where("since <= file_no")
    return mode_lists(leading.drop("since"), ["file_no"], "word", ["first", "first_rank"], "most_common_word_overall")


def after_each_file(files: DataFrame, added: dict[str, DataFrame]) -> DataFrame:
    """``files`` (file_no and any other columns) with the columns of the user summary
    over the records of each file and all before it.

    ``added`` (people, balances, levels, words) has what all files so far added;
    ``files`` has the newest of them, numbered without gaps.  A state without records
    has totals of 0, empty lists and nulls."""
    first, last = files.agg(F.min("file_no"), F.max("file_no")).first()
    before = first - 1

    def merged(rows: DataFrame, keys: list[str], sums: list[str], firsts: list[str]) -> DataFrame:
        known = rows.withColumn("file_no", F.greatest("file_no", F.lit(before)))
        return known.groupBy("file_no", *keys).agg(*[F.sum(c).alias(c) for c in sums], *[F.min(c).alias(c) for c in firsts])

    sums, firsts = list(PEOPLE_SUMS), ["first", "first_active"]
    groups = running_totals(merged(added["people"], ["age", "fruit"], sums, firsts), ["age", "fruit"], sums, firsts, last)
    strawberry, apple = F.col("fruit") == "strawberry", F.coalesce(F.col("fruit") == "apple", F.lit(False))
    apples = groups.where((F.col("fruit") == "apple") & F.col("age").isNotNull())
    favourite = apples.groupBy("file_no").agg(F.max_by("age", F.struct("users", -F.col("first"))).alias("age_with_most_apple_lovers"))
    stats = groups.groupBy("file_no").agg(
        F.sum("posts").alias("total_post_count"),
        *[F.sum(c).alias(c) for c in PEOPLE_SUMS[3:]],
        F.sum(F.when(strawberry, F.col("with_balance"))).alias("strawberry_with_balance"),
        F.sum(F.when(strawberry, F.col("balance"))).alias("strawberry_balance"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.try_divide(F.sum(F.col("age") * F.col("users")).cast("double"), F.sum(F.when(F.col("age").isNotNull(), F.col("users")))).alias("age_mean"),
        F.expr("percentile(age, 0.5, users)").alias("age_median"),
        F.min(F.when(~apple, F.col("age"))).alias("youngest_age_hating_apples"),
        F.max(F.when(~apple, F.col("age"))).alias("oldest_age_hating_apples"),
    )
    mean = F.try_divide(F.col("balance"), F.col("with_balance")).cast("decimal(38,6)")  # rounded to the nearest
    floor = F.when(mean * F.col("with_balance") > F.col("balance"), mean - F.lit("0.000001").cast("decimal(38,6)")).otherwise(mean)
    means = stats.where(f"file_no > {before}").select("file_no", floor.alias("floor")).where("floor IS NOT NULL")

    active = groups.groupBy("file_no", "fruit").agg(F.sum("active").alias("users"), F.min("first_active").alias("first"))
    at_median = groups.join(stats.select("file_no", "age_median"), "file_no").where("age = age_median")
    # Single amounts count only between the lowest and the highest mean.
    low, high = means.agg(_step(F.min("floor")), _step(F.max("floor"))).first()
    near = added["balances"].where(F.col("step").between(low or 0, high or 0)).select("file_no", "fruit", "bal", "users", "first")
    far = added["levels"].where(F.col("step") > (high or 0)).select("file_no", "fruit", (F.col("step") * STEP).cast(near.schema["bal"].dataType).alias("bal"), "users", "first")
    amounts = merged(near.union(far), ["fruit", "bal"], ["users"], ["first"])
    changes = added["words"].withColumn("file_no", F.greatest("file_no", F.lit(before))).groupBy("file_no", "word").agg(
        F.sum("users").alias("users"), F.min_by("first_rank", "first").alias("first_rank"), F.min("first").alias("first")
    )
    found = files
    for part in (
        stats, favourite, _most_common_words(changes, files), _fruit_lists(active, "fruit_active_users"),
        _fruit_lists(at_median, "fruit_median_age"), _fruit_lists(_above_mean(amounts, means, last), "fruit_acct_balance_gt_mean"),
    ):
        found = found.join(part, "file_no", "left")
    ratio = lambda total, count: F.try_divide(F.col(total).cast("double"), F.col(count))
    listed = lambda name: F.coalesce(name, F.array().cast("array<string>")).alias(name)
    return found.select(
        *files.columns,
        F.coalesce("total_post_count", F.lit(0)).cast("bigint").alias("total_post_count"),
        listed("most_common_word_overall"),
        F.coalesce(F.col("balance").cast("double"), F.lit(0.0)).alias("balance_total"),
        ratio("balance", "with_balance").alias("balance_mean"),
        ratio("active_balance", "active_with_balance").alias("active_user_mean"),
        ratio("strawberry_balance", "strawberry_with_balance").alias("strawberry_lovers_mean"),
        "age_min", "age_max", "age_mean", "age_median", "age_with_most_apple_lovers",
        "youngest_age_hating_apples", "oldest_age_hating_apples",
        *[listed(f"fruit_{c}") for c in U.COHORTS],
    )
