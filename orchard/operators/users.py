"""User profiles, cohorts and the one-row user summary.

A user record has ``line_no`` (input order), ``name{first,last}``,
``posts[{post}]``, ``age``, ``isActive``, ``favoriteFruit`` and ``balance``
(currency text).  Users have no key: a repeated record is counted each time.

Two readings of the summary exist.  ``documented`` makes every field mean what
its name says.  ``as_coded`` is a compatibility reading for reports produced
under an older definition: the strawberry "mean" is a sum, the median has its
odd/even branches swapped, the apple-hating ages are ages with no apple lover
at all, the above-mean balance cohort compares balances with the mean *age*,
fruit modes are single values, and the overall common word is the most
frequent word of all posts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.money import balance_value
from orchard.operators import words as W
from orchard.operators.frequency import first_mode, mode_lists, modes, value_counts
from orchard.operators.quantiles import median_as_coded

SEMANTICS = ("documented", "as_coded")
COHORTS = ("active_users", "median_age", "acct_balance_gt_mean")


def _check(semantics: str) -> None:
    if semantics not in SEMANTICS:
        raise ValueError(f"unknown semantics {semantics!r}")


def full_name() -> Column:
    """``first last``; null when the name or either part is null."""
    return F.concat(F.col("name.first"), F.lit(" "), F.col("name.last"))


def post_count() -> Column:
    return F.coalesce(F.size("posts"), F.lit(0)).cast("int")


def facts(users: DataFrame) -> DataFrame:
    """The light per-user columns every statistic needs (no posts)."""
    return users.select(
        "line_no",
        "age",
        F.col("isActive").alias("is_active"),
        F.col("favoriteFruit").alias("fruit"),
        balance_value("balance").alias("bal"),
    )


# ---------------------------------------------------------------- profiles


def profiles(users: DataFrame, key: Sequence[str] = W.KEY, partitioned: bool = False) -> DataFrame:
    """One flat profile per user record, keyed by ``key`` (``line_no`` for the
    user file, ``file_name, line_no`` for raw deliveries).

    Posts travel through exactly one shuffle: users' ``(key, posts)`` are
    hash-partitioned by key, and tokenising, per-user counts and top words all
    run inside that partitioning.  The other profile fields, including the
    post count, are computed before any shuffle, so the join back moves only
    those light columns.  With ``partitioned`` the input is already
    hash-partitioned by ``key`` and is used as it is.
    """
    key = list(key)
    light = users.select(
        *key,
        full_name().alias("full_name"),
        post_count().alias("post_count"),
        "age",
        F.col("isActive").alias("is_active"),
        F.col("favoriteFruit").alias("favorite_fruit"),
        balance_value("balance").cast("double").alias("balance"),
    )
    posts = users.select(*key, "posts")
    parted = posts if partitioned else W.by_user(posts, key)
    lists = W.top_word_lists(W.counted_by_user(parted, key), key)
    empty = F.array().cast("array<string>")
    return light.join(lists, key, "left").select(
        *key,
        "full_name",
        "post_count",
        F.coalesce("most_common_word_in_posts", empty).alias("most_common_word_in_posts"),
        "age",
        "is_active",
        "favorite_fruit",
        "balance",
    )


def by_initial(profiles_df: DataFrame, initials: tuple[str, ...] = ("J",)) -> DataFrame:
    """Profiles whose full name's first character is one of ``initials``."""
    return profiles_df.where(F.substring("full_name", 1, 1).isin(*initials))


def users_by_initial(users: DataFrame, initials: tuple[str, ...] = ("J",)) -> DataFrame:
    """User records whose full name starts with one of ``initials``.  Filtering
    the records before building profiles keeps the other users out of the
    word pipeline (a filter on the finished profiles cannot reach it)."""
    return users.where(F.substring(full_name(), 1, 1).isin(*initials))


def name_initial_counts(users: DataFrame) -> DataFrame:
    initial = F.when(F.length(full_name()) > 0, F.substring(full_name(), 1, 1))
    return users.groupBy(initial.alias("initial")).agg(F.count(F.lit(1)).alias("users"))


# ------------------------------------------------------------- statistics


def stats(users: DataFrame) -> DataFrame:
    """One row of the scalar statistics every summary variant starts from."""
    f = facts(users)
    not_apple = ~F.coalesce(F.col("fruit") == "apple", F.lit(False))
    strawberry = F.coalesce(F.col("fruit") == "strawberry", F.lit(False))
    active = F.coalesce(F.col("is_active"), F.lit(False))
    zero = F.lit(0).cast("decimal(38,6)")
    return f.agg(
        F.count(F.lit(1)).alias("users"),
        F.count("bal").alias("users_with_balance"),
        F.coalesce(F.sum("bal"), zero).alias("balance_sum"),
        F.count(F.when(active, F.col("bal"))).alias("active_with_balance"),
        F.sum(F.when(active, F.col("bal"))).alias("active_sum"),
        F.count_if(strawberry).alias("strawberry_lovers"),
        F.count(F.when(strawberry, F.col("bal"))).alias("strawberry_with_balance"),
        F.coalesce(F.sum(F.when(strawberry, F.col("bal"))), zero).alias("strawberry_sum"),
        F.min("age").alias("age_min"),
        F.max("age").alias("age_max"),
        F.avg("age").alias("age_mean"),
        F.median("age").alias("age_median"),
        F.min(F.when(not_apple, F.col("age"))).alias("youngest_not_apple"),
        F.max(F.when(not_apple, F.col("age"))).alias("oldest_not_apple"),
    )


def _mean(total: str, count: str) -> Column:
    return F.try_divide(F.col(total).cast("double"), F.col(count))


def balance_summary(users: DataFrame) -> DataFrame:
    return stats(users).select(
        "users",
        "users_with_balance",
        F.col("balance_sum").cast("double").alias("balance_total"),
        _mean("balance_sum", "users_with_balance").alias("balance_mean"),
        _mean("active_sum", "active_with_balance").alias("active_user_mean"),
        _mean("strawberry_sum", "strawberry_with_balance").alias("strawberry_lovers_mean"),
    )


def strawberry_balance_total(users: DataFrame) -> DataFrame:
    return stats(users).select(
        "strawberry_lovers",
        F.col("strawberry_sum").cast("double").alias("strawberry_lovers_total"),
    )


def balance_by_fruit(users: DataFrame) -> DataFrame:
    f = facts(users)
    return f.groupBy(F.col("fruit").alias("favorite_fruit")).agg(
        F.count(F.lit(1)).alias("users"),
        F.coalesce(F.sum("bal"), F.lit(0).cast("decimal(38,6)")).cast("double").alias("balance_total"),
        F.try_divide(F.sum("bal").cast("double"), F.count("bal")).alias("balance_mean"),
        F.count_if(F.coalesce(F.col("is_active"), F.lit(False))).alias("active_users"),
    )


def balance_parse_failures(users: DataFrame) -> DataFrame:
    return users.where(F.col("balance").isNotNull() & balance_value("balance").isNull()).select(
        "line_no", "balance"
    )


def age_histogram(users: DataFrame) -> DataFrame:
    return users.groupBy("age").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce(F.col("isActive"), F.lit(False))).alias("active_users"),
        F.count_if(F.coalesce(F.col("favoriteFruit") == "apple", F.lit(False))).alias("apple_lovers"),
    )


def ages_without_apple_lovers(users: DataFrame) -> DataFrame:
    """Distinct non-null ages at which nobody favours exactly ``apple``: one
    aggregate by age instead of a set difference of two distinct scans."""
    apple = F.coalesce(F.col("favoriteFruit") == "apple", F.lit(False))
    return (
        users.where(F.col("age").isNotNull())
        .groupBy("age")
        .agg(F.count_if(apple).alias("apples"))
        .where(F.col("apples") == 0)
        .select("age")
    )


def fruit_value_counts(users: DataFrame) -> DataFrame:
    return value_counts(facts(users), "fruit").select(
        F.col("fruit").alias("favorite_fruit"), F.col("n").alias("users"),
        F.col("first_seen").alias("first_line"),
    )


def fruit_counts_by_age(users: DataFrame) -> DataFrame:
    return value_counts(facts(users), "fruit", ["age"]).select(
        "age", F.col("fruit").alias("favorite_fruit"), F.col("n").alias("users"),
        F.col("first_seen").alias("first_line"),
    )


def fruit_preference_by_age_band(users: DataFrame, width: int = 10) -> DataFrame:
    """Per age band (``width`` years, named by its lowest age; null ages form
    their own band) and exact favourite-fruit text: users and their share of
    the band.  The share window runs over the (band, fruit) counts, a handful
    of rows per band."""
    band = (F.floor(F.col("age") / width) * width).cast("int").alias("age_band")
    counts = facts(users).groupBy(band, F.col("fruit").alias("favorite_fruit")).agg(
        F.count(F.lit(1)).alias("users")
    )
    in_band = F.sum("users").over(Window.partitionBy("age_band"))
    return counts.withColumn("share", F.col("users") / in_band)


def age_with_most_apple_lovers(users: DataFrame) -> Column:
    """Scalar: the age with the most exact-``apple`` lovers; on a tie the age
    whose first apple lover comes first."""
    f = facts(users).where((F.col("fruit") == "apple") & F.col("age").isNotNull())
    return first_mode(value_counts(f, "age"), "age", [F.col("first_seen")])


def age_summary(users: DataFrame) -> DataFrame:
    return stats(users).select(
        "age_min",
        "age_max",
        "age_mean",
        "age_median",
        age_with_most_apple_lovers(users).alias("age_with_most_apple_lovers"),
        F.col("youngest_not_apple").alias("youngest_age_hating_apples"),
        F.col("oldest_not_apple").alias("oldest_age_hating_apples"),
    )


def median_age(users: DataFrame, semantics: str = "documented") -> Column:
    _check(semantics)
    if semantics == "documented":
        return stats(users).select("age_median").scalar()
    return median_as_coded(users, "age")


def median_age_as_coded(users: DataFrame) -> DataFrame:
    return stats(users).select(median_age(users, "as_coded").alias("median_age"))


# ---------------------------------------------------------------- cohorts


def cohort_flags(users: DataFrame, semantics: str = "documented") -> DataFrame:
    """Per user: the cohort flags (false, never null) and the balance value.

    ``median_age``: age equals the median age.  ``above_mean_balance``: the
    balance exceeds the mean balance, compared exactly as
    ``balance * count > sum``; ``as_coded`` compares it with the mean age.
    """
    _check(semantics)
    # One struct-valued subquery: every statistic the flags need comes from a
    # single run of the statistics aggregate.
    s = stats(users).select(F.struct("users_with_balance", "balance_sum", "age_mean", "age_median")).scalar()
    f = facts(users)
    median = s["age_median"] if semantics == "documented" else median_age(users, semantics)
    if semantics == "documented":
        above = F.col("bal") * s["users_with_balance"] > s["balance_sum"]
    else:
        above = F.col("bal") > s["age_mean"]
    false = F.lit(False)
    return f.select(
        "line_no",
        "fruit",
        F.coalesce(F.col("is_active"), false).alias("is_active"),
        F.coalesce(F.col("fruit") == "apple", false).alias("apple_lover"),
        F.coalesce(F.col("fruit") == "strawberry", false).alias("strawberry_lover"),
        F.coalesce(F.col("age") == median, false).alias("median_age"),
        F.coalesce(above, false).alias("above_mean_balance"),
        F.col("bal").cast("double").alias("balance"),
    )


def cohort_fruit_counts(users: DataFrame, semantics: str = "documented") -> DataFrame:
    """``cohort, fruit, n, first_seen`` over the three summary cohorts."""
    flags = cohort_flags(users, semantics)
    labels = F.array_compact(
        F.array(
            F.when(F.col("is_active"), F.lit(COHORTS[0])),
            F.when(F.col("median_age"), F.lit(COHORTS[1])),
            F.when(F.col("above_mean_balance"), F.lit(COHORTS[2])),
        )
    )
    member = flags.where(F.col("fruit").isNotNull()).select(
        "line_no", "fruit", F.explode(labels).alias("cohort")
    )
    return value_counts(member, "fruit", ["cohort"])


def cohort_top_fruit(users: DataFrame) -> DataFrame:
    """Every fruit tied for the top count of each cohort, first seen first."""
    tied = modes(cohort_fruit_counts(users, "documented"), ["cohort"], [F.col("first_seen")])
    return tied.select(
        "cohort",
        F.col("fruit").alias("favorite_fruit"),
        F.col("n").alias("users"),
        F.col("tie_rank").cast("int"),
    )


def cohort_top_fruit_as_coded(users: DataFrame) -> DataFrame:
    """One row per cohort: its single most common fruit (first seen on a
    tie), null for an empty cohort."""
    tied = modes(cohort_fruit_counts(users, "as_coded"), ["cohort"], [F.col("first_seen")])
    winners = tied.where(F.col("tie_rank") == 1).select("cohort", F.col("fruit").alias("favorite_fruit"))
    names = stats(users).select(F.explode(F.array(*[F.lit(c) for c in COHORTS])).alias("cohort"))
    return names.join(winners, "cohort", "left")


# ---------------------------------------------------------------- summary


def user_summary(users: DataFrame, semantics: str = "documented", built: DataFrame | None = None) -> DataFrame:
    """The one-row, 16-value summary of the user file (flat columns; see
    ``orchard.sources.sinks.nest_summary`` for the nested JSON form).

    ``built``: the ``profiles`` of the same users, where a run has stored them.  The
    documented summary then takes words and post counts from there and reads no posts."""
    _check(semantics)
    s = stats(users)
    empty = F.array().cast("array<string>")

    if built is not None and semantics == "documented":
        top_words = built.select("line_no", F.posexplode("most_common_word_in_posts").alias("place", "word"))
        top_words = top_words.select("line_no", "word", (F.col("place") + 1).alias("tie_rank"))
        posts = built.agg(F.sum("post_count").alias("posts"))
    else:
        # Posts are counted from the same partitioned rows that the word pipeline reads,
        # so the large posts column is read and shuffled once for the whole summary.
        parted = W.by_user(users.select("line_no", "posts"))
        counted = W.counted_by_user(parted)
        top_words = W.top_words_of(counted) if semantics == "documented" else None
        posts = parted.agg(F.sum(post_count()).alias("posts"))
    if semantics == "documented":
        tied_words = W.mode_of_user_top_words(top_words, ranked=False)
        word_order = ["first_line", "first_rank"]
    else:
        tied_words = W.corpus_top_words(W.corpus_word_counts(W.word_counts_of(counted)), ranked=False)
        word_order = ["first_line", "first_pos"]
    overall = mode_lists(tied_words, [], "word", word_order).select("modes").scalar()

    fruit_counts = cohort_fruit_counts(users, semantics)
    tied_fruit = modes(fruit_counts, ["cohort"], [F.col("first_seen")])
    if semantics == "documented":
        per_cohort = mode_lists(tied_fruit, ["cohort"], "fruit", ["tie_rank"])
        # All three cohorts' lists in one map-valued subquery (one run of the
        # cohort pipeline instead of one per cohort).
        lists = per_cohort.agg(F.map_from_entries(F.collect_list(F.struct("cohort", "modes")))).scalar()

        def fruit(c: str) -> Column:
            return F.coalesce(F.element_at(lists, F.lit(c)), empty)

        strawberry = _mean("strawberry_sum", "strawberry_with_balance")
        median = F.col("age_median")
        youngest, oldest = F.col("youngest_not_apple"), F.col("oldest_not_apple")
    else:
        firsts = tied_fruit.where(F.col("tie_rank") == 1)
        winners = firsts.agg(F.map_from_entries(F.collect_list(F.struct("cohort", "fruit")))).scalar()

        def fruit(c: str) -> Column:
            return F.element_at(winners, F.lit(c))

        strawberry = F.col("strawberry_sum").cast("double")
        median = median_age(users, "as_coded")
        no_apple = ages_without_apple_lovers(users).agg(F.struct(F.min("age").alias("lo"), F.max("age").alias("hi")))
        range_ = no_apple.scalar()
        youngest, oldest = range_["lo"], range_["hi"]

    total_posts = posts.select(F.coalesce("posts", F.lit(0)).cast("bigint")).scalar()
    return s.select(
        total_posts.alias("total_post_count"),
        F.coalesce(overall, empty).alias("most_common_word_overall"),
        F.col("balance_sum").cast("double").alias("balance_total"),
        _mean("balance_sum", "users_with_balance").alias("balance_mean"),
        _mean("active_sum", "active_with_balance").alias("active_user_mean"),
        strawberry.alias("strawberry_lovers_mean"),
        "age_min",
        "age_max",
        "age_mean",
        median.alias("age_median"),
        age_with_most_apple_lovers(users).alias("age_with_most_apple_lovers"),
        youngest.alias("youngest_age_hating_apples"),
        oldest.alias("oldest_age_hating_apples"),
        *[fruit(c).alias(f"fruit_{c}") for c in COHORTS],
    )


def repeated_user_records(users: DataFrame) -> DataFrame:
    """Groups of two or more records with identical content.

    A 64-bit hash of the content finds candidate groups with a shuffle of
    (hash, line_no) pairs only; full records are then shuffled just for the
    candidates and grouped on the exact content, so hash collisions cannot
    merge different records.
    """
    content = ["name", "posts", "age", "isActive", "favoriteFruit", "balance"]
    hashed = users.withColumn("__h", F.xxhash64(*content))
    candidates = (
        hashed.groupBy("__h").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1).select("__h")
    )
    dup = hashed.join(candidates, "__h", "left_semi")
    groups = dup.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("line_no")).alias("lines")
    )
    return groups.where(F.col("copies") > 1).select(
        F.element_at("lines", 1).alias("first_line"),
        "copies",
        F.slice("lines", 2, F.col("copies").cast("int") - 1).alias("other_lines"),
    )


def balance_quartiles_by_cohort(users: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per cohort (active users, apple lovers, strawberry lovers): users with a
    balance value and approximate balance quartiles (each within
    ``1/accuracy`` of its rank), to set the cohort means beside their spread."""
    flags = cohort_flags(users, "documented")
    labels = F.array_compact(
        F.array(
            F.when(F.col("is_active"), F.lit("active_users")),
            F.when(F.col("apple_lover"), F.lit("apple_lovers")),
            F.when(F.col("strawberry_lover"), F.lit("strawberry_lovers")),
        )
    )
    member = flags.where(F.col("balance").isNotNull()).select(F.explode(labels).alias("cohort"), "balance")
    q = F.percentile_approx("balance", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return member.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"), q.alias("q")).select(
        "cohort",
        "users",
        F.col("q")[0].alias("q1"),
        F.col("q")[1].alias("median"),
        F.col("q")[2].alias("q3"),
    )


def approx_quantiles(values: DataFrame, col: str, qs: list[float], out: str, accuracy: int = 10000) -> DataFrame:
    """One row per ``q``: a value whose rank is within ``1/accuracy`` of ``q``
    (Greenwald-Khanna summaries merged across tasks)."""
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy)
    row = values.where(F.col(col).isNotNull()).agg(arr.alias("v"))
    qcol = F.array(*[F.lit(float(q)) for q in qs])
    return row.select(F.posexplode(qcol).alias("i", "q"), "v").select(
        "q", F.col("v")[F.col("i")].alias(out)
    )
