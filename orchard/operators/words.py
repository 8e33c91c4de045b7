"""Word statistics over the posts of user records.

Input rows are users (``line_no`` plus ``posts``, an array of ``{post}``
structs).  Words follow ``orchard.functions.text``: runs of non-whitespace,
case and punctuation kept.  The order of first appearance of a word is
``(line_no, post_pos, word_pos)``.

``by_user`` hash-partitions users' posts by key once, and ``counted_by_user``
counts each user's words inside that user's row, so posts cross the network once
and a task never holds the words of all its users.  Corpus-wide counts shuffle by
word after a map-side combine, so a very common word is pre-summed in every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.text import words
from orchard.operators.frequency import modes

_POS_BITS = 32

KEY = ("line_no",)


def by_user(users: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Users hash-partitioned by their key (the shuffle that spreads one
    large input file over all tasks and co-locates every per-user step)."""
    return users.repartition(*key)


def tokenize(users: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., post_pos, word_pos, word``: one row per word occurrence."""
    posts = users.select(*key, F.posexplode("posts").alias("post_pos", "p"))
    return posts.select(
        *key,
        "post_pos",
        F.posexplode(words(F.col("p.post"))).alias("word_pos", "word"),
    )


def _pack(post_pos: str, word_pos: str):
    # (post_pos, word_pos) as one order-preserving BIGINT, so the first
    # occurrence is a plain min() inside a hash aggregate.
    return F.shiftleft(F.col(post_pos).cast("bigint"), _POS_BITS) + F.col(word_pos)


def _once(array: Column) -> Column:
    # Through a one-row generator: Catalyst would otherwise copy the expression into
    # filters and lambdas that use it, and build the array again for each element.
    return F.explode(F.array(array))


def counted_by_user(parted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., counted``: each user's different words as an array of ``(less, first_pos,
    word)``, the most frequent first, then by first appearance; ``less`` is the negative
    count.  ``parted`` comes from ``by_user``; records with the same key count as one
    user, and users without words have no row.

    Posts are brought together by key, and a user's words are then sorted and counted
    within the row: a task's memory follows its posts, not the rows that its words
    would make."""
    users = parted.groupBy(*key).agg(F.collect_list(F.transform("posts", lambda p: p["post"])).alias("records"))
    empty = F.array().cast("array<string>")
    places = F.transform(
        "records",
        lambda record: F.flatten(F.transform(record, lambda post, i: F.transform(
            F.coalesce(words(post), empty), lambda w, j: F.struct(w.alias("word"), (F.shiftleft(i.cast("bigint"), _POS_BITS) + j).alias("pos"))
        ))),
    )
    found = users.select(*key, _once(F.sort_array(F.flatten(places))).alias("found")).where(F.size("found") > 0)
    # Where each word's run of occurrences begins, with the earliest of them.
    begins = F.filter(
        F.sequence(F.lit(0), F.size("found") - 1),
        lambda i: (i == 0) | (F.get("found", i)["word"] != F.get("found", i - 1)["word"]),
    )
    runs = found.select(*key, "found", _once(begins).alias("begins"))
    counted = F.transform("begins", lambda i, k: F.struct(
        (i - F.coalesce(F.get("begins", k + 1), F.size("found"))).cast("bigint").alias("less"),
        F.get("found", i)["pos"].alias("first_pos"),
        F.get("found", i)["word"].alias("word"),
    ))
    return runs.select(*key, _once(F.sort_array(counted)).alias("counted"))


def word_counts_of(counted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The rows of ``user_word_counts`` from ``counted_by_user``."""
    return _with_places(counted.select(*key, F.inline("counted")).withColumn("n", -F.col("less")), key)


def _tied() -> Column:
    return F.filter("counted", lambda c: c["less"] == F.get("counted", F.lit(0))["less"])


def top_words_of(counted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """The rows of ``user_top_words`` from ``counted_by_user``."""
    return counted.select(*key, F.posexplode(_tied()).alias("place", "top")).select(
        *key, "top.word", (-F.col("top.less")).alias("n"), (F.col("place") + 1).alias("tie_rank"), "top.first_pos"
    )


def user_word_counts(tokens: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., word, n, first_post_pos, first_word_pos, first_pos`` from single
    occurrences.  From users, ``counted_by_user`` needs far less memory."""
    counts = tokens.groupBy(*key, "word").agg(
        F.count(F.lit(1)).alias("n"), F.min(_pack("post_pos", "word_pos")).alias("first_pos")
    )
    return _with_places(counts, key)


def _with_places(counts: DataFrame, key: Sequence[str]) -> DataFrame:
    return counts.select(
        *key,
        "word",
        "n",
        F.shiftright("first_pos", _POS_BITS).cast("int").alias("first_post_pos"),
        (F.col("first_pos").bitwiseAND(F.lit((1 << _POS_BITS) - 1))).cast("int").alias("first_word_pos"),
        "first_pos",
    )


def user_top_words(word_counts: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., word, n, tie_rank, first_pos``: each user's words tied for
    that user's highest count, ranked by first appearance."""
    return modes(word_counts, list(key), [F.col("first_pos")]).select(
        *key, "word", "n", F.col("tie_rank").cast("int"), "first_pos"
    )


def top_word_lists(counted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., most_common_word_in_posts`` from ``counted_by_user``: the tied words as
    an array in first-appearance order (users without words have no row)."""
    tied = F.transform(_tied(), lambda c: c["word"])
    return counted.select(*key, tied.alias("most_common_word_in_posts"))


def word_diversity(counted: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """``key..., words, distinct_words, distinct_share`` per user with words, from
    ``counted_by_user``: how many words a user wrote, how many different ones, and
    their ratio."""
    total = F.aggregate("counted", F.lit(0).cast("bigint"), lambda n, c: n - c["less"])
    sums = counted.select(*key, total.alias("words"), F.size("counted").cast("bigint").alias("distinct_words"))
    return sums.withColumn("distinct_share", F.col("distinct_words") / F.col("words"))


def corpus_word_counts(word_counts: DataFrame) -> DataFrame:
    """``word, n, users, first_line, first_pos``: totals over all users.

    ``first_pos`` is the word's first position inside ``first_line``;
    ``(line_no, word)`` is unique, so ``min_by`` is deterministic.
    """
    return word_counts.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("users"),
        F.min("line_no").alias("first_line"),
        F.min_by("first_pos", "line_no").alias("first_pos"),
    )


def corpus_top_words(corpus: DataFrame, ranked: bool = True) -> DataFrame:
    """``word, n, tie_rank``: words with the highest total, in input order.
    With ``ranked=False``: the tied rows of ``corpus`` unnumbered."""
    order = [F.col("first_line"), F.col("first_pos")]
    if not ranked:
        return modes(corpus, [], order, rank_col=None)
    tied = modes(corpus, [], order)
    return tied.select("word", "n", F.col("tie_rank").cast("int"))


def most_frequent_words(users: DataFrame, tracked: int = 8192) -> DataFrame:
    """``word, n, tie_rank``: the same rows as ``corpus_top_words`` straight from
    ``users``, without moving posts or the vocabulary.

    A frequent-items sketch that tracks ``tracked`` words names the candidates, and a
    second pass counts just those.  The sketch gives no word less than its true count and
    none more than ``3.5 / tracked`` of all words too much, so words whose estimate is
    further below the highest can't lead.  Where even the highest is within that error
    (nearly all words are rare), all words are counted."""
    tokens = tokenize(users)
    sketch = F.expr(f"approx_top_k(word, {tracked // 4}, {tracked})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).first()
    error, best = 3.5 / tracked * found.total, max((t["count"] for t in found.top or []), default=0)
    if best <= 3 * error:
        return corpus_top_words(corpus_word_counts(word_counts_of(counted_by_user(by_user(users)))))
    candidates = [t["item"] for t in found.top if t["count"] >= best - error]
    place = F.struct("line_no", "post_pos", "word_pos")
    counts = tokens.where(F.col("word").isin(candidates)).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("first"))
    # At most ``tracked / 4`` rows from here on.
    ranked = counts.withColumn("rank", F.rank().over(Window.orderBy(F.desc("n")))).where("rank = 1")
    return ranked.select("word", "n", F.row_number().over(Window.orderBy("first")).alias("tie_rank"))


def mode_of_user_top_words(top_words: DataFrame, ranked: bool = True) -> DataFrame:
    """``word, users, tie_rank``: words that are a top word of the most users.
    A word is first seen at the smallest ``line_no`` having it as a top word,
    then by its place among that user's top words.  With ``ranked=False``:
    ``word, users, first_line, first_rank`` unnumbered."""
    per_word = top_words.groupBy("word").agg(
        F.count(F.lit(1)).alias("users"),
        F.min("line_no").alias("first_line"),
        F.min_by("tie_rank", "line_no").alias("first_rank"),
    )
    order = [F.col("first_line"), F.col("first_rank")]
    if not ranked:
        return modes(per_word, [], order, n="users", rank_col=None)
    tied = modes(per_word, [], order, n="users")
    return tied.select("word", "users", F.col("tie_rank").cast("int"))


def top_words_by_group(users: DataFrame, group: str) -> DataFrame:
    """``group, word, n``: per value of ``group`` (nulls excluded), the words
    tied for the highest count over that group's posts."""
    tokens = (
        users.where(F.col(group).isNotNull())
        .select(group, F.explode("posts").alias("p"))
        .select(group, F.explode(words(F.col("p.post"))).alias("word"))
    )
    counts = tokens.groupBy(group, "word").agg(F.count(F.lit(1)).alias("n"))
    return modes(counts, [group], [F.col("word")], rank_col=None).select(group, "word", "n")


def approx_distinct_words(tokens: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct words."""
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def heavy_hitter_words(
    tokens: DataFrame, report_share: float = 0.001, ignore_share: float = 0.0005, tracked: int = 100_000
) -> DataFrame:
    """``word, n_estimate``: every word occurring at least ``report_share`` of
    all occurrences, and none below ``ignore_share``.

    One pass with a frequent-items sketch that tracks at most ``tracked`` words,
    however large the vocabulary.  Its counts are off by at most ``3.5 / tracked``
    of all occurrences (0.0035 %), which the midpoint threshold leaves room for.
    """
    threshold = (report_share + ignore_share) / 2
    most = int(2 / threshold)  # more words than can reach the threshold
    sketch = F.expr(f"approx_top_k(word, {most}, {tracked})")
    found = tokens.agg(F.count(F.lit(1)).alias("total"), sketch.alias("top")).select("total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(threshold) * F.col("total")).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("n_estimate")
    )
