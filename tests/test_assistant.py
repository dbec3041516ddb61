"""All questions in these tests are synthetic."""

from decimal import Decimal

import pytest

from mandilake.assistant import queries
from mandilake.assistant.answers import SUPPORTED_TOPICS_MESSAGE, answer
from mandilake.operators.reshape import create_literal_df
from mandilake.sql_specs import load_statement
from tests import builders as b
from tests.comparison import assert_same_rows, run_sql


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_answers_match_sql_spec_and_cite_sources(spark, request, data):
    data_dir = request.getfixturevalue(data)
    answers = queries.question_answers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in answers],
        run_sql(load_statement("question_values"), data_dir)[1],
    )
    for row in answers:
        assert bool(row.sources) == (row.value is not None)
        assert (SUPPORTED_TOPICS_MESSAGE in row.answer) == (
            row.intent in ("help", "unknown")
        )
        if row.value is not None:
            formatted_values = (
                f"₹{row.value:,.2f}",
                f"{row.value:.1%}",
                f"{row.value:,.0f} ",
            )
            assert any(formatted in row.answer for formatted in formatted_values), row


def test_empty_shop_returns_zero_metrics_null_rankings_and_forecast(spark):
    expected = {
        "revenue": 0,
        "top 3 sellers": 0,
        "worst sellers": 0,
        "delays": 0,
        "pareto": 0,
        "dq": 0,
    }
    expected |= {
        "cities": None,
        "categories": None,
        "discounts": None,
        "order 1": None,
        "forecast": 2500,
    }
    questions = create_literal_df(
        spark, [{"question_id": i, "question": text} for i, text in enumerate(expected)]
    )
    forecast_rows = [
        {
            "model": "rf",
            "horizon_d": horizon,
            "asof_date": b.DEFAULT_DATE,
            "yhat": Decimal(1250),
        }
        for horizon in (1, 2)
    ]
    answers = sorted(
        answer(
            questions, b.make_shop(spark), create_literal_df(spark, forecast_rows)
        ).collect()
    )
    assert [row.value for row in answers] == list(expected.values())
    assert "₹2,500" in answers[-1].answer and not any(
        "null" in row.answer for row in answers
    )


def build_question_rows(*texts):
    return [
        {"question_id": i, "asked_at": b.BASE_REQUEST_TIME, "question": text}
        for i, text in enumerate(texts)
    ]


def test_order_lookup_covers_every_question_with_an_order_id(spark, tmp_path):
    questions = build_question_rows(
        "Order #007?",
        "where is order 7",
        "order 8",
        "order 9",
        "order " + "9" * 20,
        "revenue",
    )
    tables = {
        "shop_orders": [b.order(7), b.order(8)],
        "shop_order_items": [b.line(2, 7), b.line(1, 7), b.line(3, 9)],
    }
    data_dir = b.write_data_set(tmp_path, questions=questions, **tables)
    lookup_df = queries.order_lookup(spark, data_dir).orderBy("question_id")
    assert lookup_df.select(
        "order_id", "found", "customer_id", "order_lines.order_item_id", "total"
    ).collect() == [
        *[(7, True, "U1", [1, 2], 300)] * 2,
        (8, True, "U1", [], 0),
        (9, False, None, None, None),
        (None, False, None, None, None),
    ]
