"""Tests that models satisfy their invariants on any input and outperform simple baselines on held-out data."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tests.support.tables import (
    Dataset,
    assert_same_rows,
    select_columns,
    collect_dicts,
    collect_tuples,
)
from tillroll.clock import to_date_id
from tillroll.models import recommendations
from tillroll.models.anomalies import receipt_anomaly_scores
from tillroll.models.brand_classifier import item_brand_classifier
from tillroll.models.forecast import daily_scan_forecast
from tillroll.models.recommendations import brand_recommendations
from tillroll.models.rejection_risk import rejection_risk_model
from tillroll.models.segments import RFM_COLUMNS, user_segments
from tillroll.sources.editions import Editions
from tillroll.sources.scratch import materialize

parametrize_samples = pytest.mark.parametrize(
    "realistic", ["sample", "large_sample"], indirect=True
)


@pytest.fixture
def realistic(request) -> Dataset:
    return request.getfixturevalue(request.param)


def test_risk_model_scores_every_labelled_receipt_after_cutoff(spark, dataset):
    expected = dataset.sql("""
        SELECT receipt_id, receipt_status = 'REJECTED' AS rejected
        FROM (SELECT DISTINCT * FROM fact_receipt WHERE receipt_id IS NOT NULL)
        QUALIFY count(*) OVER (PARTITION BY receipt_id) = 1
            AND scan_date_id >= 20240801 AND receipt_status IN ('ACCEPTED', 'REJECTED')
    """)
    scored = collect_dicts(rejection_risk_model(spark, dataset.folder))
    assert_same_rows(select_columns(scored, "receipt_id", "rejected"), expected)
    assert all(0 <= row["risk"] <= 1 for row in scored)


@parametrize_samples
def test_risk_model_ranks_rejected_receipts_higher(spark, realistic, record_property):
    scored = rejection_risk_model(spark, realistic.folder).toArrow().to_pandas()
    rejected_count = scored.rejected.sum()
    accepted_count = (~scored.rejected).sum()
    roc_auc = (
        scored.risk.rank()[scored.rejected].mean() - (rejected_count + 1) / 2
    ) / accepted_count
    record_property("area_under_curve", roc_auc)
    assert roc_auc >= 0.65


def test_risk_model_has_no_label_leakage(spark, sample, source):
    def flip_holdout_label(row: dict) -> dict:
        flipped = {"ACCEPTED": "REJECTED", "REJECTED": "ACCEPTED"}.get(
            row["receipt_status"], row["receipt_status"]
        )
        return (
            row | {"receipt_status": flipped}
            if (row["scan_date_id"] or 0) >= 20240801
            else row
        )

    receipts = [flip_holdout_label(row) for row in sample.rows("fact_receipt")]
    flipped_dir = source(
        fact_receipt=receipts, fact_receipt_item=sample.rows("fact_receipt_item")
    )
    before = dict(
        collect_tuples(rejection_risk_model(spark, sample.folder), "receipt_id", "risk")
    )
    after = dict(
        collect_tuples(rejection_risk_model(spark, flipped_dir), "receipt_id", "risk")
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("rejected_total", [5, 5000])
def test_risk_model_trains_on_two_receipts_with_identical_or_separable_features(
    spark, source, rejected_total
):
    receipts = [
        {
            "receipt_id": f"{status}{day}",
            "scan_date_id": day,
            "receipt_status": status,
            "total_spent": Decimal(total),
        }
        for status, total in {"ACCEPTED": 5, "REJECTED": rejected_total}.items()
        for day in (20240731, 20240801)
    ]
    risks = dict(
        collect_tuples(
            rejection_risk_model(spark, source(fact_receipt=receipts)),
            "rejected",
            "risk",
        )
    )
    assert 0 <= risks[False] <= risks[True] <= 1
    assert risks[False] + risks[True] == pytest.approx(1, abs=0.01)


def labelled_descriptions(
    dataset: Dataset,
) -> tuple[dict[str, str], dict[str, str | None]]:
    """Split descriptions into training and scoring sets, each labelled with its most frequent brand, if any."""
    brand_counts = defaultdict(Counter)
    for row in dataset.sql(
        "SELECT description, brand_id FROM fact_receipt_item ORDER BY brand_id"
    ):
        if (row["description"] or "").strip(" "):
            brand_counts[row["description"]].update(
                [] if row["brand_id"] is None else [row["brand_id"]]
            )
    labels = {
        text: max(counts, key=counts.get, default=None)
        for text, counts in brand_counts.items()
    }
    training_labels = {
        text: brand
        for text, brand in labels.items()
        if brand is not None and len(text) % 5
    }
    return training_labels, {
        text: brand for text, brand in labels.items() if text not in training_labels
    }


def test_classifier_predicts_a_training_label_for_every_unseen_description(
    spark, dataset, output_dir
):
    training_labels, scoring_labels = labelled_descriptions(dataset)
    predictions = collect_tuples(
        item_brand_classifier(spark, dataset.folder, output_dir)
    )
    assert sorted((text, label) for text, label, _ in predictions) == sorted(
        scoring_labels.items()
    )
    assert {predicted for *_, predicted in predictions} <= set(training_labels.values())
    proposed_brands = training_labels | {
        text: label or predicted for text, label, predicted in predictions
    }
    unbranded = dataset.sql("FROM fact_receipt_item WHERE brand_id IS NULL")
    expected = [
        row | {"proposed_brand_id": proposed_brands.get(row["description"])}
        for row in unbranded
    ]
    assert_same_rows(Editions(spark, output_dir).read("proposed_items"), expected)


@parametrize_samples
def test_classifier_accuracy_on_held_out_descriptions(
    spark, realistic, record_property
):
    training_brands = set(labelled_descriptions(realistic)[0].values())
    predictions = collect_tuples(item_brand_classifier(spark, realistic.folder))
    accuracy = np.mean(
        [
            label == predicted
            for _, label, predicted in predictions
            if label in training_brands
        ]
    )
    record_property("accuracy", accuracy)
    assert accuracy >= 0.7


def test_segments_include_exact_rfm_metrics(spark, dataset):
    expected = dataset.sql("""
        SELECT user_id, DATE '2024-11-21' - max(scanned) AS recency_days, count(*) AS receipt_count,
               sum(spend) AS total_spend
        FROM (
            SELECT user_id, max(day)::DATE AS scanned, greatest(max(total_spent), 0) AS spend
            FROM (SELECT *, try_strptime(scan_date_id::VARCHAR, '%Y%m%d') AS day FROM fact_receipt)
            WHERE user_id IS NOT NULL AND receipt_id IS NOT NULL
              AND day IS NOT NULL AND scan_date_id BETWEEN 10000000 AND 20241121
            GROUP BY user_id, receipt_id
        )
        GROUP BY user_id
    """)
    users_df = user_segments(spark, dataset.folder)
    assert_same_rows(
        users_df.where("segment BETWEEN 0 AND 4").drop("segment"), expected
    )


@parametrize_samples
def test_segments_converge_with_low_within_cluster_variance(
    spark, realistic, record_property
):
    users = user_segments(spark, realistic.folder).toArrow().to_pandas()
    log_features = np.log1p(users[list(RFM_COLUMNS)].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [scaled_features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    nearest_centroid = (
        ((scaled_features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    unexplained_variance = ((scaled_features - centroids[users.segment]) ** 2).sum() / (
        scaled_features**2
    ).sum()
    record_property("unexplained", unexplained_variance)
    assert (nearest_centroid == users.segment).mean() >= 0.95
    assert unexplained_variance <= 0.35


def test_identical_users_share_a_segment(spark, source):
    receipts = [
        {"receipt_id": user, "user_id": user, "scan_date_id": 20240101}
        for user in "abc"
    ]
    assert (
        len(
            set(
                collect_tuples(
                    user_segments(spark, source(fact_receipt=receipts)), "segment"
                )
            )
        )
        == 1
    )


def purchased_brands_by_user(
    dataset: Dataset, date_predicate: str
) -> dict[str, set[str]]:
    rows = dataset.sql(f"""
        SELECT user_id, list(DISTINCT brand_id) AS brands
        FROM fact_receipt JOIN fact_receipt_item USING (receipt_id)
        WHERE user_id IS NOT NULL AND brand_id IS NOT NULL AND scan_date_id {date_predicate}
        GROUP BY ALL
    """)
    return {row["user_id"]: set(row["brands"]) for row in rows}


def test_recommends_top_five_unpurchased_brands_by_score(spark, dataset):
    purchased = purchased_brands_by_user(dataset, "< 20240901")
    catalogue = set().union(*purchased.values())
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(
        collect_tuples(brand_recommendations(spark, dataset.folder))
    ):
        recs_by_user[user].append(rec)
    assert recs_by_user.keys() <= purchased.keys()
    for user, brands in purchased.items():
        eligible = catalogue - brands
        scores = [score for *_, score in recs_by_user[user]]
        assert [rank for rank, *_ in recs_by_user[user]] == list(
            range(1, min(5, len(eligible)) + 1)
        )
        assert len({brand for _, brand, _ in recs_by_user[user]} & eligible) == len(
            scores
        )
        assert scores == sorted(filter(np.isfinite, scores), reverse=True)


def test_recommendations_are_independent_of_scoring_batch_size(
    spark, messy, monkeypatch
):
    expected = collect_dicts(brand_recommendations(spark, messy.folder).drop("score"))
    monkeypatch.setattr("tillroll.models.recommendations.BRANDS_PER_PAGE", 7)
    assert_same_rows(brand_recommendations(spark, messy.folder).drop("score"), expected)


def hits_and_baseline_hits(spark, dataset: Dataset) -> tuple[int, int]:
    """Count recommendations later purchased, for the model and a baseline of the most popular unpurchased brands."""
    purchased = purchased_brands_by_user(dataset, "< 20240901")
    holdout = purchased_brands_by_user(dataset, ">= 20240901")
    popular = [
        brand
        for brand, _ in Counter(
            sorted(b for brands in purchased.values() for b in brands)
        ).most_common()
    ]
    baseline_recs = [
        (user, brand)
        for user in purchased
        for brand in [b for b in popular if b not in purchased[user]][:5]
    ]
    model_recs = collect_tuples(
        brand_recommendations(spark, dataset.folder), "user_id", "brand_id"
    )
    return tuple(
        sum(brand in holdout.get(user, ()) for user, brand in recs)
        for recs in (model_recs, baseline_recs)
    )


@parametrize_samples
def test_recommendations_outperform_popularity_baseline(
    spark, realistic, record_property
):
    hits, baseline_hits = hits_and_baseline_hits(spark, realistic)
    record_property("hits", (hits, baseline_hits))
    assert hits > baseline_hits


def test_recommendations_are_independent_of_partitioning(spark, sample, settings):
    expected = collect_dicts(brand_recommendations(spark, sample.folder).drop("score"))
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(
        brand_recommendations(spark, sample.folder).drop("score"), expected
    )


def test_receipt_shared_by_all_users_does_not_materialize_join_fanout(
    spark, source, monkeypatch
):
    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    row_counts = []
    monkeypatch.setattr(recommendations, "materialize", materialize_and_count)
    rows = [
        {
            "receipt_id": receipt,
            "user_id": f"u{n}",
            "scan_date_id": 20240101,
            "brand_id": brand,
        }
        for n in range(200)
        for receipt, brand in (("hot", f"common{n}"), (f"r{n}", f"rare{n % 9}"))
    ]
    recs = collect_tuples(
        brand_recommendations(spark, source(fact_receipt=rows, fact_receipt_item=rows)),
        "brand_id",
    )
    assert len(recs) == 200 * 5 and all(brand.startswith("rare") for (brand,) in recs)
    assert max(row_counts) <= len(rows)


def test_user_purchases_are_aggregated_before_shuffle(source, settings, shuffled_by):
    settings(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.autoBroadcastJoinThreshold": "32k",
        }
    )
    receipts = [
        {"receipt_id": f"r{n}", "user_id": f"u{n}", "scan_date_id": 20240101}
        for n in range(2000)
    ]
    items = [
        {"receipt_id": f"r{n}", "brand_id": f"b{(n + offset) % 30}"}
        for n in range(2000)
        for offset in range(20)
    ]
    recs, shuffle_bytes = shuffled_by(
        brand_recommendations, source(fact_receipt=receipts, fact_receipt_item=items)
    )
    assert len(recs) == 5 * len(receipts)
    assert 0 < shuffle_bytes < 200 * len(items)


def daily_volumes(dataset: Dataset) -> Counter:
    rows = dataset.sql("""
        SELECT category, try_strptime(scan_date_id::VARCHAR, '%Y%m%d')::DATE AS day, count(DISTINCT receipt_id) AS n
        FROM fact_receipt JOIN fact_receipt_item USING (receipt_id) JOIN dim_brand USING (brand_id)
        WHERE category IS NOT NULL AND scan_date_id >= 20230101 AND day IS NOT NULL
        GROUP BY ALL
    """)
    return Counter({(row["category"], row["day"]): row["n"] for row in rows})


def test_forecast_covers_four_weeks_for_every_category_with_history(spark, dataset):
    volumes = daily_volumes(dataset)
    categories = {category for category, day in volumes if day <= date(2024, 10, 23)}
    days = [date(2024, 10, 24) + timedelta(n) for n in range(28)]
    rows = sorted(collect_tuples(daily_scan_forecast(spark, dataset.folder)))
    assert [row[:3] for row in rows] == [
        (name, day, volumes[name, day]) for name in sorted(categories) for day in days
    ]
    assert all(0 <= forecast < np.inf for *_, forecast in rows)


def test_forecast_outperforms_trailing_mean_baseline(
    spark, large_sample, record_property
):
    volumes = daily_volumes(large_sample)
    errors = [
        (
            forecast - actual,
            np.mean(
                [volumes[name, date(2024, 10, 23) - timedelta(n)] for n in range(28)]
            )
            - actual,
        )
        for name, _, actual, forecast in collect_tuples(
            daily_scan_forecast(spark, large_sample.folder)
        )
    ]
    rmse, baseline_rmse = np.sqrt(np.mean(np.square(errors), axis=0))
    record_property("error_ratio", rmse / baseline_rmse)
    assert rmse <= 0.85 * baseline_rmse


def test_forecast_captures_weekly_seasonality_and_ignores_data_after_cutoff(
    spark, source
):
    monday = date(2024, 1, 1)
    volumes = [1, 1, 1, 1, 0, 3, 3] * 4 + [50]
    rows = [
        {
            "receipt_id": f"{day}-{n}",
            "scan_date_id": to_date_id(monday + timedelta(day)),
            "brand_id": "b",
        }
        for day, volume in enumerate(volumes)
        for n in range(volume)
    ]
    source_dir = source(
        fact_receipt=rows,
        fact_receipt_item=rows,
        dim_brand=[{"brand_id": "b", "category": "Bakery"}],
    )
    forecast_df = daily_scan_forecast(
        spark, source_dir, monday, monday + timedelta(27), horizon_days=7
    )
    assert [
        forecast for *_, forecast in sorted(collect_tuples(forecast_df))
    ] == pytest.approx(volumes[:7])


def test_every_receipt_has_finite_anomaly_score_and_non_negative_consistency_z_scores(
    spark, dataset
):
    scores_df = receipt_anomaly_scores(spark, dataset.folder).where(
        "anomaly_score BETWEEN 0 AND 1e6"
    )
    expected = dataset.sql(
        "SELECT DISTINCT receipt_id FROM fact_receipt WHERE receipt_id IS NOT NULL"
    )
    assert_same_rows(
        scores_df.where("least(item_price_z, total_gap_z, account_z) >= 0").select(
            "receipt_id"
        ),
        expected,
    )


def test_spend_anomaly_is_relative_to_user_history(spark, source):
    totals = {"frugal": [5] * 27 + [400], "lavish": [400] * 28}
    receipts = [
        {
            "receipt_id": f"{user}{n}",
            "user_id": user,
            "scan_date_id": 20240101 + n,
            "total_spent": Decimal(total),
        }
        for user in totals
        for n, total in enumerate(totals[user])
    ]
    users = [{"user_id": user, "created_date": datetime(2023, 1, 1)} for user in totals]
    scores_df = receipt_anomaly_scores(
        spark, source(fact_receipt=receipts, dim_user=users)
    )
    first, second, *_ = sorted(
        collect_tuples(scores_df, "anomaly_score", "receipt_id", "main_reason"),
        reverse=True,
    )
    assert first[1:] == ("frugal27", "spend")
    assert first[0] > 3 * second[0]
