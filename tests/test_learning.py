"""Evaluate the models on holdout data and check for data leakage."""

from __future__ import annotations

from collections import Counter
from datetime import date
from itertools import product
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from orderloom.plans.learning.categories import UNCATEGORIZED, categorize_spend
from orderloom.plans.learning.forecast import (
    forecast_region_orders,
    forecast_total_orders,
)
from orderloom.plans.learning.lag import predict_invoice_lag
from orderloom.plans.learning.linkage import link_suppliers_learned
from orderloom.plans.learning.pending import predict_pending_invoices
from orderloom.plans.learning.segments import FEATURES, segment_suppliers
from tests.support import (
    assert_same_rows,
    write_data_folder,
    connect_duckdb,
    collect_tuples,
)


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_pending_scores_meet_holdout_auc_threshold(spark, large_sample_dir):
    labelled_pdf = as_pandas(predict_pending_invoices(spark, large_sample_dir)).dropna()
    is_pending = labelled_pdf.is_pending.astype(bool)
    positive_ranks = labelled_pdf.pending_score.rank()[is_pending]
    roc_auc = (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        ~is_pending
    ).sum()
    assert roc_auc >= 0.7


def test_pending_scores_ignore_holdout_statuses(spark, awkward, awkward_dir, tmp_path):
    scored_df = predict_pending_invoices(spark, awkward_dir)
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT invoice_id,
                  CASE invoice_status WHEN 'Pending' THEN true WHEN 'Paid' THEN false END AS label
           FROM po_invoices JOIN po_orders USING (order_id)
           WHERE label IS NULL OR invoice_date IS NULL OR invoice_date >= '2024-09-01'"""
    )
    assert_same_rows(scored_df.drop("pending_score"), expected.fetchall())
    assert as_pandas(scored_df).pending_score.between(0, 1).all()

    invoices = [
        (
            {**row, "invoice_status": "Pending", "invoice_hold_reason": "Changed"}
            if (row["invoice_date"] or date.min) >= date(2024, 9, 1)
            else row
        )
        for row in awkward["invoices"]
    ]
    data_dir = write_data_folder(tmp_path, **awkward | {"invoices": invoices})
    rerun_df = predict_pending_invoices(spark, data_dir)
    assert set(collect_tuples(rerun_df.drop("is_pending"))) == set(
        collect_tuples(scored_df.drop("is_pending"))
    )


def test_predicted_lags_beat_median_baseline(spark, large_sample_dir):
    ((median,),) = connect_duckdb(large_sample_dir).sql("""SELECT median(days) FROM (
                   SELECT min(invoice_date - order_date) AS days
                   FROM po_orders JOIN po_invoices USING (order_id)
                   WHERE order_date < '2024-07-01' GROUP BY order_id)""").fetchall()
    predictions_pdf = as_pandas(predict_invoice_lag(spark, large_sample_dir)).dropna()
    mae = (predictions_pdf.actual_days - predictions_pdf.predicted_days).abs().mean()
    assert mae <= 0.8 * (predictions_pdf.actual_days - median).abs().mean()


def test_predicted_lags_ignore_invoices_of_holdout_orders(
    spark, awkward, awkward_dir, tmp_path
):
    predictions_df = predict_invoice_lag(spark, awkward_dir)
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT order_id, min(invoice_date - order_date)
           FROM po_orders LEFT JOIN po_invoices USING (order_id)
           WHERE order_date >= '2024-07-01' GROUP BY order_id"""
    )
    holdout_lags = dict(expected.fetchall())
    assert_same_rows(predictions_df.drop("predicted_days"), holdout_lags.items())
    assert as_pandas(predictions_df).predicted_days.between(0, 10**7).all()

    invoices = [
        row for row in awkward["invoices"] if row["order_id"] not in holdout_lags
    ]
    rerun_df = predict_invoice_lag(
        spark, write_data_folder(tmp_path, **awkward | {"invoices": invoices})
    )
    assert set(collect_tuples(rerun_df.drop("actual_days"))) == set(
        collect_tuples(predictions_df.drop("actual_days"))
    )


def count_by_region_month(data_dir: str) -> Counter:
    region_months = connect_duckdb(data_dir).sql(
        """SELECT nullif(town, ''), date_trunc('month', order_date)::DATE
           FROM po_orders JOIN po_suppliers USING (supplier_id)"""
    )
    return Counter(region_months.fetchall())


def test_forecast_beats_last_month_baseline(spark, large_sample_dir):
    counts = count_by_region_month(large_sample_dir)
    rows = collect_tuples(forecast_region_orders(spark, large_sample_dir))
    forecast_error = sum(abs(forecast - actual) for _, _, forecast, actual in rows)
    baseline_error = sum(
        abs(counts[region, date(2024, 9, 1)] - actual) for region, *_, actual in rows
    )
    assert forecast_error <= 0.95 * baseline_error


def test_forecast_ignores_holdout_months(spark, awkward, awkward_dir, tmp_path):
    months = [date(2024, n, 1) for n in (10, 11, 12)]
    counts = count_by_region_month(awkward_dir)
    regions = {region for region, month in counts if month < months[0]}
    forecast_df = forecast_region_orders(spark, awkward_dir)
    assert_same_rows(
        forecast_df.drop("forecast_orders"),
        [
            (region, month, counts[region, month])
            for region in regions
            for month in months
        ],
    )
    assert as_pandas(forecast_df).forecast_orders.between(0, 10**7).all()

    orders = [row for row in awkward["orders"] if row["order_date"] < months[0]]
    rerun_df = forecast_region_orders(
        spark, write_data_folder(tmp_path, **awkward | {"orders": orders})
    )
    assert set(collect_tuples(rerun_df.drop("actual_orders"))) == set(
        collect_tuples(forecast_df.drop("actual_orders"))
    )


def test_total_forecast_captures_seasonality_and_trend():
    doubling_history = {
        offset: (offset % 12 + 1) * (2 if offset >= -12 else 1)
        for offset in range(-24, 0)
    }
    assert [forecast_total_orders(doubling_history, month) for month in (0, 1, 12)] == [
        4,
        8,
        8,
    ]
    assert forecast_total_orders(doubling_history | {-15: 10**6}, 0) == 4
    assert forecast_total_orders({-3: 0, -2: 10, -1: 20}, 0) == pytest.approx(
        (9.5 + 20) / 1.95
    )


def test_forecast_uses_full_order_history(spark, tmp_path):
    suppliers = [{"supplier_id": 1, "town": "Old"}, {"supplier_id": 2, "town": "New"}]
    old_orders = [
        {"supplier_id": 1, "order_date": date(2022, 1 + n % 9, 1)} for n in range(900)
    ]
    new_orders = [
        {"supplier_id": 2, "order_date": date(2024, 1 + n % 9, 1)} for n in range(900)
    ]

    def run_forecast(dir_name: str, orders: list[dict]) -> dict[str, float]:
        forecast_df = forecast_region_orders(
            spark,
            write_data_folder(tmp_path / dir_name, suppliers=suppliers, orders=orders),
        )
        return dict(collect_tuples(forecast_df.select("region", "forecast_orders")))

    combined = run_forecast("both", old_orders + new_orders)
    assert (
        0
        < combined["Old"]
        < combined["New"]
        < run_forecast("new", new_orders)["New"]
        == pytest.approx(100)
    )
    assert 0 < run_forecast("old", old_orders)["Old"] < 100


def test_segments_are_compact(spark, large_sample_dir):
    segments_pdf = as_pandas(segment_suppliers(spark, large_sample_dir))
    features = segments_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (
        sq_distances[np.arange(len(segments_pdf)), segments_pdf.segment].sum()
        <= 0.5 * scaled_features.size
    )
    assert (sq_distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95


def test_segment_features_match_sql(spark, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT supplier_id, ln(1 + count(*)), ln(1 + avg(invoice_amount)),
                  count(*) FILTER (invoice_status = 'Pending') / count(*)
           FROM po_invoices JOIN po_orders USING (order_id)
           WHERE invoice_amount > 0 GROUP BY supplier_id ORDER BY supplier_id"""
    )
    actual = sorted(collect_tuples(segment_suppliers(spark, awkward_dir)))
    for row, (supplier_id, *features) in zip(actual, expected.fetchall(), strict=True):
        assert row[0] == supplier_id and list(row[1:4]) == pytest.approx(features)


@pytest.mark.parametrize("amounts", [[5, 5, 5], [5, 5, 900]])
def test_fewer_distinct_feature_vectors_than_segments(spark, tmp_path, amounts):
    data_dir = write_data_folder(
        tmp_path,
        orders=[{"order_id": n, "supplier_id": n} for n in range(3)],
        invoices=[
            {"order_id": n, "invoice_amount": amount}
            for n, amount in enumerate(amounts)
        ],
    )
    segments = [
        row[-1] for row in sorted(collect_tuples(segment_suppliers(spark, data_dir)))
    ]
    assert segments[0] == segments[1] and len(set(segments)) == len(set(amounts))


@pytest.mark.parametrize("carriage_rows", [60, 900])
def test_categorization_recovers_true_categories(spark, tmp_path, carriage_rows):
    category_terms = [
        (["Oak", "Pine"], ["planks", "beams", "doors"]),
        (["Brass", "Steel"], ["pipes", "taps", "valves"]),
        (["Green", "Dried"], ["tea", "beans", "lentils"]),
    ]
    rng, items = Random(1), []
    for n in range(1_800):
        # About 5% of items get a random category, not their supplier's. The amount encodes the label.
        category = rng.randrange(3) if n % 19 == 0 else n % 3
        words = [
            *map(rng.choice, category_terms[category]),
            rng.choice(["", "x12", "- keep dry"]),
        ]
        item_fields = {
            "item_description": " ".join(words),
            "item_amount": 10_000**category,
        }
        items.append({"item_id": n, "order_id": n % 60, **item_fields})
    for n in range(carriage_rows):
        items.append(
            {"item_id": -1 - n, "order_id": n % 60, "item_description": "Carriage"}
        )
    orders = [{"order_id": n, "supplier_id": n} for n in range(60)]

    spend_df = categorize_spend(
        spark, write_data_folder(tmp_path, items=items, orders=orders)
    )
    category_totals_df = spend_df.groupBy("category").sum("item_rows", "spend")
    totals = {name: sums for name, *sums in collect_tuples(category_totals_df)}
    assert totals.pop(UNCATEGORIZED) == [carriage_rows, None]
    assert sorted(amount / row_count for row_count, amount in totals.values()) == [
        1,
        10**4,
        10**8,
    ]


def test_categorization_does_not_truncate_large_vocabulary(spark, tmp_path):
    # Each supplier has 900 items described only by a unique synthetic token.
    tokens = map("".join, product(ascii_lowercase, repeat=4))
    items = []
    for supplier_id, category in enumerate(["timber", "plumbing", "groceries"] * 10):
        descriptions = [category] * 300 + [next(tokens) for _ in range(900)]
        items += [
            {"order_id": supplier_id, "item_description": text} for text in descriptions
        ]
    orders = [{"order_id": n, "supplier_id": n} for n in range(30)]

    spend_df = categorize_spend(
        spark, write_data_folder(tmp_path, items=items, orders=orders)
    )
    assert_same_rows(
        spend_df.selectExpr("supplier_id", "split_part(category, '/', 1)", "item_rows"),
        [
            (n, category, 1_200)
            for n, category in enumerate(["timber", "plumbing", "groceries"] * 10)
        ],
    )


def test_categorization_preserves_total_spend(spark, as_if_large, awkward_dir):
    expected = connect_duckdb(awkward_dir).sql(
        """SELECT supplier_id, count(*), sum(item_amount)
           FROM po_items JOIN po_orders USING (order_id) GROUP BY supplier_id"""
    )
    spend_df = (
        categorize_spend(spark, awkward_dir)
        .groupBy("supplier_id")
        .sum("item_rows", "spend")
    )
    assert_same_rows(spend_df, expected.fetchall())


def test_linkage_matches_misspelled_and_renamed_suppliers(spark, tmp_path):
    rng = Random(2)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=9))

    # Synthetic suppliers, a third of which share the same phone number.
    suppliers = [
        {
            "supplier_id": n,
            "supplier_name": f"{generate_word()} Ltd",
            "address": f"{n} {generate_word()} Road ",
            "town": f"Town {n % 4}",
            "contact_number": "111-1111" if n % 3 == 0 else f"555-{n:04}",
            "email": f"{generate_word()}@firm.example",
        }
        for n in range(300)
    ]
    existing_suppliers = suppliers[:200]
    expected_matches = {}
    extract = []
    for supplier in suppliers[120:]:
        n, name = supplier["supplier_id"], supplier["supplier_name"]
        name_variant = [
            name.upper(),
            name[1:],
            f"{generate_word()} Group",
            name[:4] + "0" + name[5:],
        ][n % 4]
        expected_matches[name_variant] = n if supplier in existing_suppliers else None
        extract.append(
            {
                "src_seq": n,
                "supplier_name": name_variant,
                "supp_address": f"{supplier['address'].replace(' ', ', ', 1)}, -, {supplier['town']}",
                "supp_contact_number": supplier["contact_number"],
                "supp_email": "n/a" if n % 8 == 1 else supplier["email"].upper(),
            }
        )
    extract.append(
        {"src_seq": 0, "supplier_name": existing_suppliers[0]["supplier_name"]}
    )

    scored_df = link_suppliers_learned(
        spark,
        write_data_folder(tmp_path, suppliers=existing_suppliers, extract=extract),
    )
    linked_df = scored_df.selectExpr(
        "supplier_name", "if(match_probability > 0.5, supplier_id, NULL)"
    )
    assert_same_rows(linked_df, expected_matches.items())


def test_linkage_matches_on_contact_details_from_minority_of_rows(spark, tmp_path):
    # The phone numbers and email addresses are synthetic.
    existing_supplier = {
        "supplier_id": 7,
        "supplier_name": "Ash",
        "contact_number": "555-0101",
        "email": "a@ash.example",
    }
    contacts = [("555-0101", "a@ash.example")] * 2 + [
        ("555-0199", "info@rowan.example")
    ] * 3
    extract = [
        {
            "src_seq": n,
            "supplier_name": "Rowan Group",
            "supp_contact_number": phone,
            "supp_email": email,
        }
        for n, (phone, email) in enumerate(contacts)
    ]
    match = link_suppliers_learned(
        spark,
        write_data_folder(tmp_path, suppliers=[existing_supplier], extract=extract),
    ).first()
    assert (match.supplier_id, match.extract_rows) == (7, 5)
    assert match.phone_agrees and match.email_agrees and match.match_probability > 0.5


def test_linkage_scores_every_unknown_name(spark, as_if_large, awkward, awkward_dir):
    existing_names = {row["supplier_name"] for row in awkward["suppliers"]}
    name_counts = Counter(row["supplier_name"] for row in awkward["extract"])
    scored_df = link_suppliers_learned(spark, awkward_dir)
    assert_same_rows(
        scored_df.select("supplier_name", "extract_rows"),
        [
            (name, count)
            for name, count in name_counts.items()
            if name and name not in existing_names
        ],
    )
    assert as_pandas(scored_df).match_probability.between(0, 1).all()
