"""The named queries: one function per question, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder holding the stored tables (``tweet_lines.parquet``,
``tweet_archive.parquet``, ``lang_codes.parquet``).  Every function reads the tables it
needs from there, builds its plan from the operators and returns a DataFrame.  Queries
whose job writes files (exports, reports, typed tables) write them to a new folder under
the shared checkpoint folder and return what was written, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetflow.functions.export import bigram_report_line, export_json, leaderboard_report_line
from tweetflow.operators import bigrams as bg
from tweetflow.operators import activity, copies, cores, filters, graph, hashtags, influence, ingest, langid, quality, similar, sketches, tables, threads
from tweetflow.operators import retweets as rt
from tweetflow.plans import incremental, jobs, reports
from tweetflow.schema import BASIC_COLUMNS, BASIC_EXPORT_KEYS, BASIC_EXPORT_SCHEMA, EXTENDED_COLUMNS, EXTENDED_EXPORT_KEYS
from tweetflow.session import work_dir
from tweetflow.sources import sinks
from tweetflow.sources.archive import read_lines, read_table

# --------------------------------------------------------------------------- helpers


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_lines(read_lines(spark, tables_dir))


def _extended(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ingest.extended_rows(_parsed(spark, tables_dir), keep)


def _basic(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    return ingest.basic_rows(ingest.parse_lines(read_lines(spark, tables_dir), rules="basic"), keep)


def _originals(spark: SparkSession, tables_dir: str, lang: str | None, keep: list[str] | None = None) -> DataFrame:
    return filters.originals(_extended(spark, tables_dir, keep), lang, keep)


def _from_export_json(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("tweetId").alias("tweet_id"),
        F.col("text"),
        F.col("userId").alias("user_id"),
        F.col("userName").alias("user_name"),
        F.col("language"),
        F.col("timestampMs").alias("timestamp_ms"),
    )


# --------------------------------------------------------------------------- ingest


def scan_archive_lines(spark: SparkSession, tables_dir: str, shards: str | None = None) -> DataFrame:
    """Raw lines of the selected shards (names or prefixes, comma-separated), unchanged."""
    return read_lines(spark, tables_dir, shards)


def flatten_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with the nine JSON paths lifted into typed nullable columns."""
    return ingest.flatten_fields(read_lines(spark, tables_dir))


def line_validity_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its basic and extended validity."""
    return ingest.line_validity_flags(read_lines(spark, tables_dir))


def basic_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six-column basic tweet table."""
    return _basic(spark, tables_dir)


def extended_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten-column extended tweet table."""
    return _extended(spark, tables_dir)


def classify_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic-valid lines as original, retweet or broken retweet."""
    return ingest.classify_retweets(read_lines(spark, tables_dir))


def ingest_basic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed basic table (with shard and line_no) and return it as stored."""
    out = work_dir(spark, "basic-table")
    jobs.ingest_basic_job(read_lines(spark, tables_dir), out)
    return spark.read.parquet(out).select("shard", "line_no", *BASIC_COLUMNS)


def ingest_extended_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed extended table and its quarantine; return the typed table as stored."""
    out = work_dir(spark, "extended-table")
    jobs.ingest_with_quarantine_job(read_lines(spark, tables_dir), out)
    return jobs.read_ingested(spark, out)[0]


def quarantine_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed extended table and its quarantine; return the quarantine as stored."""
    out = work_dir(spark, "extended-table")
    jobs.ingest_with_quarantine_job(read_lines(spark, tables_dir), out)
    return jobs.read_ingested(spark, out)[1]


def restore_full_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole text of every valid tweet, also where the stream had cut it."""
    return copies.full_texts(read_lines(spark, tables_dir))


def recover_retweeted_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tweets known only from their retweets as a typed table; return it as stored."""
    out = work_dir(spark, "recovered-tweets")
    sinks.write_table(copies.recovered_tweets(read_lines(spark, tables_dir)), out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- filters


def tweets_in_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Extended tweets (originals and retweets) whose language tag is exactly ``lang``."""
    return filters.in_language(_extended(spark, tables_dir), lang)


def originals_in_language(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Original extended tweets in one language."""
    return _originals(spark, tables_dir, lang)


def retweets_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All retweet rows of the extended table."""
    return filters.retweets(_extended(spark, tables_dir))


def retweet_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(retweeted tweet, credited author) of every retweet row."""
    return filters.retweet_targets(_extended(spark, tables_dir))


def language_tweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid (basic) tweets per exact language value."""
    return quality.language_tweet_counts(_basic(spark, tables_dir))


# --------------------------------------------------------------------------- exports


def language_filter_export(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Export one language as a single JSON-lines file; return the file's rows."""
    out = work_dir(spark, f"language-{lang}")
    jobs.language_filter_job(read_lines(spark, tables_dir), lang, out, single_file=True)
    return _from_export_json(spark.read.schema(BASIC_EXPORT_SCHEMA).json(out))


def export_languages_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every exported language into its own folder; return the written rows."""
    out = work_dir(spark, "languages")
    jobs.export_languages_job(read_lines(spark, tables_dir), read_table(spark, tables_dir, "lang_codes"), out)
    written = spark.read.schema(BASIC_EXPORT_SCHEMA).json(out)
    return _from_export_json(written).select("language", "tweet_id", "text", "user_id", "user_name", "timestamp_ms")


def export_tweets_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Basic tweets as export JSON lines, written to a new folder and read back."""
    out = work_dir(spark, "tweets-json")
    jobs.export_json_job(_basic(spark, tables_dir), out, BASIC_EXPORT_KEYS)
    return spark.read.text(out).select(F.col("value").alias("line"))


def export_extended_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extended tweets as export JSON lines (null retweet links omitted)."""
    return _extended(spark, tables_dir).select(export_json(EXTENDED_EXPORT_KEYS).alias("line"))


# --------------------------------------------------------------------------- bigrams


def tokenize_texts(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Raw space-separated tokens of each original tweet in one language."""
    return bg.with_tokens(_originals(spark, tables_dir, lang)).select("tweet_id", "tokens")


def normalize_tokens_compat(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Tokens normalised by the compatibility rule of the bigram report."""
    tweets = _originals(spark, tables_dir, lang)
    return tweets.select("tweet_id", bg.normalized_tokens(tweets, "compat").alias("tokens"))


def normalize_tokens_clean(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Tokens trimmed, lower-cased and stripped of edge symbols."""
    tweets = _originals(spark, tables_dir, lang)
    return tweets.select("tweet_id", bg.normalized_tokens(tweets, "clean").alias("tokens"))


def expand_bigrams(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Adjacent normalised word pairs of each original tweet, with their position."""
    return bg.expand_bigrams(_originals(spark, tables_dir, lang), keep=["tweet_id"])


def bigram_counts(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Occurrences of every bigram in one language's originals."""
    return bg.count_bigrams(bg.expand_bigrams(_originals(spark, tables_dir, lang), with_pos=False))


def bigram_collocations(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Every bigram of one language's originals with how much more often it occurs than by chance."""
    return bg.collocations(bigram_counts(spark, tables_dir, lang))


def top_bigrams_report(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 10) -> DataFrame:
    """Write the ranked bigram report; return (rank, w1, w2, n)."""
    out = work_dir(spark, f"bigrams-{lang}")
    return jobs.top_bigrams_job(read_lines(spark, tables_dir), lang, out, k)


def bigram_report_lines(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 10) -> DataFrame:
    """The report lines ``((w1,w2),n)`` of the ranked bigrams, in rank order."""
    ranked = top_bigrams_report(spark, tables_dir, lang, k)
    return ranked.select("rank", bigram_report_line(F.col("w1"), F.col("w2"), F.col("n")).alias("line"))


def incremental_bigram_counts(spark: SparkSession, tables_dir: str, lang: str = "es", cut: str | None = None) -> DataFrame:
    """Keep a stored bigram table current: count shards up to ``cut``, then merge the rest.

    Without ``cut`` the middle shard name is used.  The second merge is run twice to show
    that shards already merged are never counted again.
    """
    lines = read_lines(spark, tables_dir)
    if cut is None:
        shards = lines.select("shard").distinct()
        first_half = shards.orderBy("shard").limit(max((shards.count() + 1) // 2, 1))
        cut = first_half.agg(F.max("shard")).first()[0] or ""
    store = work_dir(spark, f"bigram-store-{lang}")
    incremental.merge_new_shards(spark, lines.where(F.col("shard") <= cut), lang, store)
    # Later shards only: this filter is pushed into the scan.
    later = lines.where(F.col("shard") > cut)
    incremental.merge_new_shards(spark, later, lang, store)
    incremental.merge_new_shards(spark, later, lang, store)
    return incremental.read_counts(spark, store)


def incremental_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each language's audience grows from shard to shard, from one stored sketch per shard."""
    store = work_dir(spark, "audience-store")
    incremental.summarise_new_shards(spark, read_lines(spark, tables_dir), store)
    return incremental.audience_growth(spark, store)


def top_bigrams_clean(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 10) -> DataFrame:
    """Top bigrams with the clean token rule."""
    return bg.top_bigrams(_originals(spark, tables_dir, lang), k, mode="clean")


def top_bigrams_per_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top bigrams of the originals of every language at once."""
    pairs = bg.expand_bigrams(_originals(spark, tables_dir, None), keep=["language"], with_pos=False)
    return bg.rank_bigrams_per_group(bg.count_bigrams(pairs, by=["language"]), ["language"], k)


def top_bigrams_distinct_tweets(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 10) -> DataFrame:
    """Top bigrams when each tweet id counts once (its first delivery)."""
    tweets = _originals(spark, tables_dir, lang, keep=["shard", "line_no"])
    first = tables.first_delivery(tweets, ["shard", "line_no", "text"])
    return bg.top_bigrams(first, k)


def bigram_totals_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: originals, bigram occurrences and distinct bigrams."""
    return bg.bigram_totals(_originals(spark, tables_dir, None))


def top_bigrams_per_hour(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 3) -> DataFrame:
    """Top bigrams of one language's originals within each event hour."""
    tweets = _originals(spark, tables_dir, lang).withColumn("hour_start", bg.hour_start())
    pairs = bg.expand_bigrams(tweets, keep=["hour_start"], with_pos=False)
    return bg.rank_bigrams_per_group(bg.count_bigrams(pairs, by=["hour_start"]), ["hour_start"], k)


def top_hashtags_per_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most used hashtags in each language's original tweets."""
    return hashtags.top_hashtags(_originals(spark, tables_dir, None), "language", k)


def top_hashtags_per_hour(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most used hashtags in original tweets per event hour and language."""
    tweets = _originals(spark, tables_dir, None).withColumn("hour_start", bg.hour_start())
    return hashtags.top_hashtags(tweets, ["hour_start", "language"], k)


# --------------------------------------------------------------------------- retweets


def retweets_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweets received per credited author."""
    return rt.retweets_per_user(_extended(spark, tables_dir))


def retweets_per_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweets per (retweeted tweet, credited author)."""
    return rt.retweets_per_tweet(_extended(spark, tables_dir))


def _per_tweet_with_totals(extended: DataFrame) -> DataFrame:
    # The per-tweet counts feed both sides of the join; they are a small aggregate, so
    # they are checkpointed once to the shared folder instead of being computed twice.
    per_tweet = rt.retweets_per_tweet(extended).checkpoint()
    per_user = per_tweet.groupBy("retweeted_user_id").agg(F.sum("tweet_retweets").cast("bigint").alias("user_retweets")).checkpoint()
    return rt.with_user_totals(per_tweet, per_user)


def with_user_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-tweet retweet counts with the author's total attached."""
    return _per_tweet_with_totals(_extended(spark, tables_dir))


def resolve_retweeted_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted targets joined to the present tweet rows with that id.

    Every present copy of a tweet is kept, so the typed tweets are needed twice (for the
    counts and for the join); they are parsed once and written as a typed table.
    """
    path = work_dir(spark, "typed-tweets")
    sinks.write_table(_extended(spark, tables_dir), path)
    extended = spark.read.parquet(path)
    return rt.resolve_tweets(_per_tweet_with_totals(extended), extended)


def best_tweet_per_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each credited author's most retweeted present tweet, with both counts."""
    extended = _extended(spark, tables_dir)
    board = rt.with_tweet_fields(rt.author_board(extended), extended)
    return board.select("author_id", "tweet_id", *rt.TWEET_FIELDS, "tweet_retweets", "user_retweets")


def most_retweeted_full_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All authors of the leaderboard, ranked, without a cut-off."""
    board = jobs.most_retweeted(read_lines(spark, tables_dir), k=None, ids_only=True)
    return board.select(F.col("rank").cast("bigint").alias("rank"), "author_id", "tweet_id", "tweet_retweets", "user_retweets")


def most_retweeted_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Write the leaderboard report; return its ranked rows."""
    out = work_dir(spark, "leaderboard")
    board = jobs.most_retweeted_job(read_lines(spark, tables_dir), out, k)
    return board.drop("tweet_json")


def leaderboard_report_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The leaderboard report lines, in rank order."""
    out = work_dir(spark, "leaderboard")
    board = jobs.most_retweeted_job(read_lines(spark, tables_dir), out, k)
    line = leaderboard_report_line(F.col("tweet_json"), F.col("tweet_retweets"), F.col("user_retweets"))
    return board.select("rank", line.alias("line"))


def reports_from_one_ingest(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Parse the archive once, write every report from the stored table, return their lines."""
    codes = read_table(spark, tables_dir, "lang_codes")
    return reports.reports_job(read_lines(spark, tables_dir), codes, work_dir(spark, "reports"), k)


def most_retweeted_authors_total(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top authors by all retweets received, present tweets or not."""
    return rt.top_authors_by_total(rt.retweets_per_user(_extended(spark, tables_dir)), k)


def absent_retweeted_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweeted tweets never present in the archive, with their retweet counts."""
    return rt.absent_retweeted_tweets(_extended(spark, tables_dir))


def most_retweeted_per_language(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The leaderboard computed within each language of the retweets."""
    board = rt.leaderboard(_extended(spark, tables_dir), k, by="language", ids_only=True)
    return board.select("language", "rank", "author_id", "tweet_id", "tweet_retweets", "user_retweets")


def most_retweeted_from_archive(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The leaderboard over the stored archive after load duplicates are removed."""
    latest = tables.latest_rows(read_table(spark, tables_dir, "tweet_archive"))
    board = rt.leaderboard(latest.select(*EXTENDED_COLUMNS), k, ids_only=True)
    return board.select("rank", "author_id", "tweet_id", "tweet_retweets", "user_retweets")


# --------------------------------------------------------------------------- tables


def repeated_tweet_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tweet ids carried by several valid lines."""
    return quality.repeated_tweet_ids(_basic(spark, tables_dir, keep=["shard", "line_no", "value"]))


def ingest_quality_by_shard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shard: lines read, valid by each rule set, retweets, not objects, repeats."""
    return quality.quality_by_shard(_parsed(spark, tables_dir))


def distinct_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One extended row per tweet id: its first delivery."""
    tweets = _extended(spark, tables_dir, keep=["shard", "line_no"])
    return tables.first_delivery(tweets, ["shard", "line_no", *[c for c in EXTENDED_COLUMNS if c != "tweet_id"]])


def archive_latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored archive cleaned to one current row per tweet id."""
    return tables.latest_rows(read_table(spark, tables_dir, "tweet_archive"))


def merge_into_archive(spark: SparkSession, tables_dir: str, run_time: str = "2030-05-19 03:00:00") -> DataFrame:
    """Upsert the archive's valid tweets into the stored archive; return the new version."""
    out = work_dir(spark, "archive")
    archive = read_table(spark, tables_dir, "tweet_archive")
    jobs.merge_archive_job(archive, read_lines(spark, tables_dir), run_time, out)
    return spark.read.parquet(out)


def remove_deleted_tweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the stored archive without deleted tweets and their retweets; return it as stored."""
    out = work_dir(spark, "archive-without-deleted")
    archive = read_table(spark, tables_dir, "tweet_archive")
    sinks.write_table(tables.without_deleted(archive, tables.deleted_tweet_ids(read_lines(spark, tables_dir))), out)
    return spark.read.schema(archive.schema).parquet(out)


def reconcile_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which tweets of the raw lines are missing from the stored archive, only there, or differ."""
    return tables.reconciled(_extended(spark, tables_dir), read_table(spark, tables_dir, "tweet_archive"))


def hourly_tweets_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event hour and language: originals and retweets."""
    return quality.hourly_by_language(_extended(spark, tables_dir))


def language_counts_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: original rows, retweet rows, distinct authors."""
    return quality.language_counts_by_kind(_extended(spark, tables_dir))


def author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author's bursts of activity, with pauses of 30 minutes or more between them."""
    return activity.author_sessions(_extended(spark, tables_dir))


def author_followers_at_retweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every retweet, the follower count that the credited author had last shown before it."""
    return activity.followers_at_retweet(_extended(spark, tables_dir, keep=["shard", "line_no"]))


# --------------------------------------------------------------------------- approximate


def approx_distinct_users_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per language (HyperLogLog++)."""
    return sketches.approx_distinct_per_group(
        _extended(spark, tables_dir), "language", F.col("user_id"), rsd=0.005, name="authors_estimate"
    )


def approx_distinct_bigrams_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bigrams per language of the originals (HyperLogLog++)."""
    pairs = bg.expand_bigrams(_originals(spark, tables_dir, None), keep=["language"], with_pos=False)
    return sketches.approx_distinct_per_group(
        pairs, "language", F.struct("w1", "w2"), rsd=0.005, name="distinct_estimate"
    )


def approx_top_bigrams(spark: SparkSession, tables_dir: str, lang: str = "es", k: int = 10) -> DataFrame:
    """Approximate top-k bigrams from per-task frequency summaries."""
    pairs = bg.expand_bigrams(_originals(spark, tables_dir, lang), with_pos=False)
    return sketches.heavy_hitters(pairs, ["w1", "w2"], k, relative_error=0.001)


def approx_most_retweeted_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Approximate top-k credited authors by retweets, from per-task summaries."""
    targets = filters.retweet_targets(_extended(spark, tables_dir))
    top = sketches.heavy_hitters(targets, ["retweeted_user_id"], k, relative_error=0.001)
    return top.select("retweeted_user_id", F.col("n_estimate").alias("user_retweets_estimate"))


# --------------------------------------------------------------------------- graph and model


def retweet_network_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected communities of users linked by retweets."""
    links = _extended(spark, tables_dir).select("user_id", "is_retweet", "retweeted_user_id").checkpoint()
    return graph.retweet_components(links)


def retweet_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Influence of every user: retweets count for more from users who are retweeted themselves."""
    links = _extended(spark, tables_dir).select("user_id", "is_retweet", "retweeted_user_id")
    return influence.retweet_influence(links.checkpoint())


def retweet_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How densely linked a group every user of the retweet network belongs to."""
    return cores.retweet_cores(_extended(spark, tables_dir).select("user_id", "is_retweet", "retweeted_user_id").checkpoint())


def similar_authors(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each retweeted author, the k others whose retweeters are most nearly the same users."""
    links = filters.retweets(_extended(spark, tables_dir))
    return similar.similar_authors(links.select(F.col("retweeted_user_id").alias("author"), F.col("user_id").alias("user")), k)


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every tweet, the start of its thread of replies, its depth there and the thread's size."""
    parsed = ingest.parse_lines(read_lines(spark, tables_dir), integers={"reply_to": "in_reply_to_status_id"})
    tweets = ingest.extended_rows(parsed, keep=["shard", "line_no", "reply_to"])
    return threads.conversation_threads(tables.first_delivery(tweets, ["reply_to"]))


def language_id_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a language identifier on labelled originals; predict the held-out ones."""
    out = work_dir(spark, "language-model")
    extended = _extended(spark, tables_dir)
    codes = read_table(spark, tables_dir, "lang_codes")
    return langid.train_and_predict(extended, codes, out)
