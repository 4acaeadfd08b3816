"""One job per published result, each taking ``(spark, data_dir)``.

``data_dir`` holds the input tables as ``<name>.parquet``. Every job reads
whole tables with declared schemas and returns a lazy DataFrame, except
where the job's point is to write something (reports, stores), which it
does under a fresh folder in the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import (
    bias,
    cards,
    catalog,
    classifier,
    complaints,
    enrich,
    outliers,
    platforms,
    prepare,
    quality,
    rankings,
    ratings,
    recommend,
    retention,
    temporal,
    text,
)
from revlens.plans import curation
from revlens.plans import ingest as ingest_plan
from revlens.plans import publish, refresh
from revlens.schema import NAME_RECORDS, TABLES
from revlens.session import fresh_dir, stored
from revlens.sources.tables import read_table, table_path
from revlens.streaming import aggregates, names, sources
from revlens.streaming import ingest as stream_ingest


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reviews")


def prepare_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated reviews with UTC calendar fields and text length."""
    return prepare.prepare_reviews(_reviews(spark, data_dir))


def global_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of whole-table rating statistics and distinct counts."""
    return ratings.global_statistics(_reviews(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of reviews per rating value."""
    return ratings.rating_distribution(_reviews(spark, data_dir))


def verified_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and spread of ratings per verified flag."""
    return ratings.verified_statistics(_reviews(spark, data_dir))


def rating_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, skewness and kurtosis of all ratings."""
    return ratings.rating_shape(_reviews(spark, data_dir))


def rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of all ratings."""
    return ratings.rating_quantiles(_reviews(spark, data_dir))


def helpful_votes_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """How helpful votes spread over rating values."""
    return ratings.helpful_votes_by_rating(_reviews(spark, data_dir))


def product_rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, reviews at each star value."""
    return ratings.product_rating_histogram(_reviews(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products and reviewers."""
    return ratings.approx_distinct_counts(_reviews(spark, data_dir))


def yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per year."""
    return temporal.yearly_activity(_reviews(spark, data_dir))


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per month of the year."""
    return temporal.monthly_activity(_reviews(spark, data_dir))


def weekday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per weekday."""
    return temporal.weekday_activity(_reviews(spark, data_dir))


def year_month_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per calendar month."""
    return temporal.year_month_activity(_reviews(spark, data_dir))


def verified_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of verified purchases per year."""
    return temporal.verified_share_by_year(_reviews(spark, data_dir))


def rating_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating quartiles per year."""
    return temporal.rating_quantiles_by_year(_reviews(spark, data_dir))


def approx_unique_reviewers_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, exact reviews and estimated distinct reviewers."""
    return temporal.approx_unique_reviewers_by_year(_reviews(spark, data_dir))


def product_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per product and year."""
    return temporal.product_yearly_trend(_reviews(spark, data_dir))


def top_products_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most reviewed products of each year."""
    return temporal.top_products_by_year(_reviews(spark, data_dir))


def top_reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 most reviewed products."""
    return rankings.top_reviewed(_reviews(spark, data_dir))


def top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 best-rated products with at least 10 reviews."""
    return rankings.top_rated(_reviews(spark, data_dir))


def worst_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 worst-rated products with at least 10 reviews."""
    return rankings.worst_rated(_reviews(spark, data_dir))


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 most active reviewers."""
    return rankings.top_reviewers(_reviews(spark, data_dir))


def helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 reviews with the most helpful votes."""
    return rankings.helpful_reviews(_reviews(spark, data_dir))


def helpful_reviews_with_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """As helpful_reviews, counting votes written with thousands separators."""
    return rankings.helpful_reviews(_reviews(spark, data_dir), strip_separators=True)


def reviewer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per reviewer."""
    return rankings.reviewer_activity_summary(_reviews(spark, data_dir))


def length_vs_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating and mean length per length band."""
    return text.length_vs_rating(_reviews(spark, data_dir))


def positive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of positive reviews."""
    return text.positive_words(_reviews(spark, data_dir))


def negative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most frequent words of negative reviews."""
    return text.negative_words(_reviews(spark, data_dir))


def sentiment_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's occurrences and reviews per sentiment class."""
    return text.sentiment_word_counts(_reviews(spark, data_dir))


def text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean length and word count of reviews with text."""
    return text.text_statistics(_reviews(spark, data_dir))


def length_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of text length and rating."""
    return text.length_rating_correlation(_reviews(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of text length."""
    return text.approx_text_length_quantiles(_reviews(spark, data_dir))


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most distinctive words of each sentiment class."""
    return text.tfidf_terms(_reviews(spark, data_dir))


def rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1000 reviews furthest above or below their product's mean."""
    return outliers.rating_outliers(_reviews(spark, data_dir))


def all_rating_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review more than two stars from its product's mean."""
    return outliers.all_rating_outliers(_reviews(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews more than two deviations from their product's mean."""
    return outliers.zscore_outliers(_reviews(spark, data_dir))


def rating_consensus_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, the mean after repeatedly trimming far-off reviews."""
    return outliers.rating_consensus_trimmed(_reviews(spark, data_dir))


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded mean and count per product, without writing anything."""
    return rankings.product_scores(_reviews(spark, data_dir))


def _names_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "name_cache"), read_table(spark, data_dir, "lookup_responses")


def parse_lookup_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name records parsed from stored service responses."""
    return enrich.parse_lookup_responses(read_table(spark, data_dir, "lookup_responses"))


def merge_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged name store, written to a new store folder and read back."""
    store, responses = _names_inputs(spark, data_dir)
    path = fresh_dir(spark, "name-store")
    enrich.merge_lookups(store, responses).write.mode("errorifexists").parquet(path)
    return spark.read.schema(NAME_RECORDS).parquet(path)


def pending_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed products with no stored name record."""
    return enrich.pending_lookups(_reviews(spark, data_dir), read_table(spark, data_dir, "name_cache"))


def with_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-reviewed ranking with product names."""
    ranked = rankings.top_reviewed(_reviews(spark, data_dir))
    names = enrich.names_of(ranked, *_names_inputs(spark, data_dir))
    return enrich.with_product_names(ranked, names, order=[F.desc("review_count"), F.asc("asin")])


def top_rated_with_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-rated ranking with product names, which are stored as JSON records."""
    ranked = rankings.top_rated(_reviews(spark, data_dir))
    order = [F.desc("avg_rating"), F.desc("review_count"), F.asc("asin")]
    return refresh.publish_named_ranking(ranked, *_names_inputs(spark, data_dir), order, fresh_dir(spark, "name-records"))


def named_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most reviewed and five best rated products, named."""
    store, responses = _names_inputs(spark, data_dir)
    return enrich.named_leaderboards(_reviews(spark, data_dir), enrich.merge_lookups(store, responses))


def lookup_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per lookup status in the refreshed name store."""
    store, responses = _names_inputs(spark, data_dir)
    return enrich.lookup_status_summary(store, responses)


def platform_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, products, mean rating and quartiles per platform."""
    return platforms.platform_statistics(_reviews(spark, data_dir), read_table(spark, data_dir, "product_meta"))


def platform_yearly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating per platform and year."""
    return platforms.platform_yearly_activity(
        _reviews(spark, data_dir), read_table(spark, data_dir, "product_meta")
    )


def product_report_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per product."""
    return cards.product_report_card(_reviews(spark, data_dir))


def review_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows failing each data-quality check of the raw reviews."""
    return quality.review_quality_profile(_reviews(spark, data_dir))


def latest_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All reviews merged into a new curated table; returns the published version."""
    return curation.upsert_curated_reviews(spark, _reviews(spark, data_dir), fresh_dir(spark, "curated-reviews"))


def _ingested(spark: SparkSession, data_dir: str) -> ingest_plan.IngestTables:
    lines = read_table(spark, data_dir, "review_lines")
    return ingest_plan.ingest_review_lines(spark, lines, fresh_dir(spark, "ingest"))


def ingest_review_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines ingested into a new curated area; returns the review rows."""
    return _ingested(spark, data_dir).reviews(spark)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines ingested, then the rejected ones replayed with the texts sent again for them; returns all review rows."""
    tables = _ingested(spark, data_dir)
    ingest_plan.replay_quarantine(spark, tables, read_table(spark, data_dir, "line_resends"))
    return tables.reviews(spark, with_run=True)


def review_lines_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines rejected by ingestion, as landed."""
    return _ingested(spark, data_dir).quarantine(spark)


def review_lines_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file, valid, invalid, blank and repeated lines."""
    return _ingested(spark, data_dir).audit(spark)


def publish_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen standard reports written under a new run folder; one row per report."""
    return publish.publish_report_set(spark, _reviews(spark, data_dir), fresh_dir(spark, "reports"))


def product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's unrounded mean and count, written as the results report and read back."""
    return publish.write_results(spark, _reviews(spark, data_dir), fresh_dir(spark, "results"))


def stored_report_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-rated ranking written as a report, then its first 100 rows served from the file."""
    return publish.stored_report_slice(spark, _reviews(spark, data_dir), fresh_dir(spark, "slice"))


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return sources.stream_table(spark, TABLES[name], table_path(data_dir, name))


def streaming_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product scores kept by a streaming aggregation over landing reviews."""
    root = fresh_dir(spark, "stream-scores")
    aggregates.run_product_scores(_stream(spark, data_dir, "reviews"), f"{root}/store", f"{root}/_checkpoint")
    return aggregates.product_scores_view(spark, f"{root}/store")


def streaming_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating distribution kept by a streaming aggregation."""
    root = fresh_dir(spark, "stream-ratings")
    aggregates.run_rating_distribution(
        _stream(spark, data_dir, "reviews"), f"{root}/store", f"{root}/_checkpoint"
    )
    return aggregates.rating_distribution_view(spark, f"{root}/store")


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity kept by a streaming aggregation, late rows apart."""
    root = fresh_dir(spark, "stream-days")
    aggregates.run_daily_activity(
        _stream(spark, data_dir, "reviews"), f"{root}/store", f"{root}/late", f"{root}/_checkpoint"
    )
    return aggregates.daily_activity_view(spark, f"{root}/store")


def incremental_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines ingested by a file stream; returns the curated review rows."""
    tables, _ = stream_ingest.run_incremental_ingest(
        _stream(spark, data_dir, "review_lines"), fresh_dir(spark, "stream-ingest")
    )
    return tables.reviews(spark)


def streaming_name_cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name store kept current while service responses stream in."""
    root = fresh_dir(spark, "stream-names")
    names.run_name_store(
        spark,
        read_table(spark, data_dir, "name_cache"),
        _stream(spark, data_dir, "lookup_responses"),
        f"{root}/store",
        f"{root}/_checkpoint",
    )
    return names.name_store_view(spark, f"{root}/store")


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A text sentiment model learned from the ratings; every review with text, scored."""
    return classifier.sentiment_classifier(_reviews(spark, data_dir))


def product_name_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name store seeded from the cached records, refreshed with the
    landed responses; returns the newly published version."""
    root = fresh_dir(spark, "name-refresh")
    store, responses = _names_inputs(spark, data_dir)
    refresh.seed_name_store(spark, store, f"{root}/store")
    run = refresh.refresh_product_names(spark, _reviews(spark, data_dir), responses, f"{root}/store", f"{root}/runs")
    return spark.read.schema(NAME_RECORDS).parquet(run.store_path)


def reviewer_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer, how far their ratings sit above or below the products' means."""
    return bias.reviewer_rating_bias(_reviews(spark, data_dir))


def verified_rating_gap_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product, verified against unverified mean rating."""
    return bias.verified_rating_gap_by_product(_reviews(spark, data_dir))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, how many raw reviews arrived late and how late."""
    return quality.late_landing_report(_reviews(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product and month, the mean rating and its three-month rolling mean."""
    return temporal.product_monthly_trend(_reviews(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean product dimension, written as a table with declared types."""
    return stored(catalog.product_catalog(read_table(spark, data_dir, "product_meta")), "product-catalog")


def ratings_by_product_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count and mean rating by the product's age at review time."""
    products = catalog.product_catalog(read_table(spark, data_dir, "product_meta"))
    return catalog.ratings_by_product_age(_reviews(spark, data_dir), products)


def reviewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each year's new reviewers write in later years."""
    return retention.reviewer_retention(_reviews(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every reviewer that they have not reviewed."""
    return recommend.product_recommendations(_reviews(spark, data_dir))


def complaint_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main themes of negative reviews and how common each is."""
    return complaints.complaint_topics(_reviews(spark, data_dir))


def sentiment_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the text sentiment model does on reviews held out of training."""
    return classifier.model_quality(classifier.sentiment_classifier(_reviews(spark, data_dir)))
