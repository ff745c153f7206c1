"""Small edge-case input tables with nulls, duplicates, ties, NaN, infinities and malformed text.

All data is synthetic, including the intentionally malformed JSON.
"""

from __future__ import annotations

import json
import random

from tests.support import INF, NAN, at

SERIES = [
    ("plain", "usd"),
    ("Plain", "usd"),
    (' sp,ace"d ', "eur"),
    ("münze", "eur"),
    ("x", "gbp"),
]
MODELS = ["main", "Main", "main ", "mödel"]
SPECIAL_VALUES = [None, NAN, INF, -INF, 0.0, -1.5]
FEATURES = ["price", "Price", "volume", "constant", "momentum_12h"]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate randomly ordered rows for all twelve input tables, keyed by table name."""
    dice = random.Random(seed)
    generators = {
        "market_bars": _market_bars,
        "source_responses": _source_responses,
        "candle_bars": _candle_bars,
        "forecast_pairs": _forecast_pairs,
        "training_runs": _training_runs,
        "run_entries": _run_entries,
        "registry_events": _registry_events,
        "model_bundles": _model_bundles,
        "scoring_requests": _scoring_requests,
        "access_log": _access_log,
        "alert_webhooks": _alert_webhooks,
    }
    tables = {name: generate(dice) for name, generate in generators.items()}
    for rows in tables.values():
        dice.shuffle(rows)
    tables["feature_ranges"] = [
        dict(feature="price", low_bound=97.0, high_bound=103.0),
        dict(feature="constant", low_bound=0.1, high_bound=0.1),
    ]
    return tables


def _maybe_corrupt(
    dice: random.Random, value, probability: float, replacements=SPECIAL_VALUES
):
    return dice.choice(replacements) if dice.random() < probability else value


def _with_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    return rows + dice.choices(rows, k=len(rows) // 8) + [rows[0]] * 9


def _series_key(pair: tuple[str, str]) -> dict:
    return dict(coin_id=pair[0], vs_currency=pair[1])


def _market_bars(dice):
    rows = []
    for pair, n_rows, corruption_rate in zip(
        SERIES, (160, 190, 70, 60, 1), (0, 0.006, 0.2, 0, 0)
    ):
        for i in range(n_rows):
            is_pegged = pair == SERIES[3] and i < 40
            rows.append(
                dict(
                    _series_key(pair),
                    ts=_maybe_corrupt(
                        dice, at(hours=i - 60 - (i % 17 == 0)), corruption_rate, [None]
                    ),
                    price=_maybe_corrupt(
                        dice,
                        0.1 if is_pegged else round(dice.gauss(100, 5), 1),
                        corruption_rate,
                    ),
                    market_cap=(
                        None
                        if n_rows == 1
                        else _maybe_corrupt(
                            dice, dice.uniform(1e9, 2e9), corruption_rate
                        )
                    ),
                    volume=_maybe_corrupt(
                        dice,
                        0.0 if is_pegged else float(dice.randrange(50)),
                        corruption_rate,
                    ),
                    extraction_time=at(
                        days=i // 50 + (i == 30) * 3, microseconds=999_999
                    ),
                )
            )
    return _with_duplicates(dice, rows)


def _chart_payload(dice, n_points: int, first_hour: int, **overrides) -> str:
    def make_points():
        timestamps = (
            int(at(hours=first_hour + i).timestamp() * 1000) for i in range(n_points)
        )
        return [[ts, round(dice.gauss(100, 5), 2)] for ts in timestamps]

    return json.dumps(
        dict(
            prices=make_points(), market_caps=make_points(), total_volumes=make_points()
        )
        | overrides
    )


def _source_responses(dice):
    epoch_ms = int(at().timestamp() * 1000)
    charts = [
        *(
            _chart_payload(dice, n_points, first_hour)
            for n_points, first_hour in ((130, -70), (101, 0), (99, 0), (0, 0), (5, 3))
        ),
        _chart_payload(dice, 120, 0, prices=[[epoch_ms + i, 1] for i in range(120)]),
        _chart_payload(
            dice,
            3,
            0,
            prices=[[epoch_ms, None], [None, 2], [epoch_ms, -3e2]],
            extra={"a": []},
        ),
        _chart_payload(dice, 2, 0, prices=[[epoch_ms, 1]]),
        _chart_payload(dice, 1, 0, market_caps=[[epoch_ms]]),
        _chart_payload(dice, 1, 0, market_caps=[[epoch_ms, 1, 2]]),
        _chart_payload(dice, 1, 0, prices=[[epoch_ms, "1"]]),
        _chart_payload(dice, 1, 0, prices=[[epoch_ms, True]]),
        _chart_payload(dice, 1, 0, prices=[None]),
        _chart_payload(dice, 0, 0, prices=None),
        _chart_payload(dice, 2, 0).replace("prices", "Prices"),
        _chart_payload(dice, 2, 0) + " trailing",
        _chart_payload(dice, 2, 0)[:-9],
        f"[{_chart_payload(dice, 2, 0)}]",
    ]
    quote = {
        "usd": 5,
        "eur": 1e-9,
        "usd_market_cap": "7",
        "eur_24h_vol": None,
        "gbp": [1],
    }
    quotes = [
        json.dumps({coin: body for coin, _ in SERIES[1:]})
        for body in (
            quote | {"last_updated_at": 1735689600},
            {"last_updated_at": "x"},
            {},
            3,
            None,
        )
    ]
    market_data = {
        "current_price": {"usd": 1.5, "eur": "2"},
        "market_cap": [],
        "circulating_supply": 7,
    }
    coin_infos = [
        json.dumps(
            dict(
                symbol="ü",
                name='a "b"\n',
                description={"en": ""},
                market_data=market_data,
            )
        ),
        json.dumps(
            dict(
                symbol=5,
                Name="x",
                description="en",
                market_cap_rank=3,
                categories=[None],
            )
        ),
        json.dumps(dict(market_cap_rank="3", categories={}, market_data=None)),
    ]
    invalid_payloads = [None, "", "null", "[]", "{}", "{'a': 1}", "<html>", '{"a": NaN']
    responses = [
        ("market_chart", 200, body) for body in charts + charts[:7] + invalid_payloads
    ]
    responses += [("simple_price", 200, body) for body in quotes * 3 + invalid_payloads]
    responses += [
        ("coin_info", 200, body) for body in invalid_payloads + coin_infos * 3
    ]
    responses += [("Market_Chart", 200, charts[0])]
    for status in (None, 399, 400, 401, 404, 429, 500):
        responses += [
            ("market_chart", status, charts[4]),
            ("simple_price", status, quotes[0]),
        ]
    return [
        dict(
            _series_key(dice.choice(SERIES)),
            response_id=response_id,
            endpoint=endpoint,
            lookback_days=dice.choice([None, 0, 1, 2, 30, -1]),
            fetched_at=at(
                days=dice.randrange(5), microseconds=dice.choice([0, 999_999])
            ),
            http_status=status,
            payload=payload,
        )
        for response_id, (endpoint, status, payload) in enumerate(responses)
    ]


def _candle_bars(dice):
    rows = []
    for pair, n_rows, corruption_rate in zip(
        SERIES, (150, 60, 40, 3, 1), (0, 0.03, 0.3, 1, 0)
    ):
        for i in range(n_rows):
            columns = ("price", "high", "low", "volume", "market_cap")
            measures = {
                name: _maybe_corrupt(dice, round(dice.gauss(10, 1), 2), corruption_rate)
                for name in columns
            }
            reported_return = _maybe_corrupt(
                dice, dice.gauss(0, 0.02), corruption_rate, [*SPECIAL_VALUES, -1.0]
            )
            rows.append(
                dict(
                    _series_key(pair),
                    ts=at(hours=i - 110),
                    reported_return=reported_return,
                    **measures,
                )
            )
    return _with_duplicates(dice, rows)


def _forecast_pairs(dice):
    rows = []
    for pair, n_points in zip(SERIES, (40, 9, 6, 2, 1)):
        constant_target = {SERIES[2]: 0.1, SERIES[3]: 0.0}.get(pair)
        for i in range(n_points):
            y_true = (
                _maybe_corrupt(dice, float(dice.randrange(5)), 0.1)
                if constant_target is None
                else constant_target
            )
            prediction = _maybe_corrupt(dice, dice.randrange(20) / 4, 0.1)
            for model, y_pred in dict(
                a=prediction, B=prediction, perfect=y_true, failed=NAN, flat=0.3
            ).items():
                rows.append(
                    dict(
                        _series_key(pair),
                        model_type=model,
                        ts=at(hours=i),
                        y_true=y_true,
                        y_pred=y_pred,
                    )
                )
    return _with_duplicates(dice, rows)


def _run_id(dice) -> str:
    return f"run{dice.randrange(70):02d}"


def _training_runs(dice):
    def make_metrics():
        values = dict(
            rmse=dice.choice([90.0, 100.0, 104.0, 600.0]),
            r2=dice.choice([0.5, 0.7, 0.9]),
        )
        values |= dict(test_rmse=dice.choice([100.0, 100.5, 120.0]), RMSE=1.0)
        return {
            k: _maybe_corrupt(dice, v, 0.15)
            for k, v in values.items()
            if dice.random() < 0.85
        }

    return [
        dict(
            run_id=f"run{i:02d}",
            experiment=(
                MODELS[0] if i < 25 else dice.choice([*MODELS[1:], *"abcdefghijkl"])
            ),
            start_time=at(hours=dice.randrange(12)),
            params=dice.choice(
                [None, {}, {"model_type": None}, {"model_type": "ridge", "a": ""}]
            ),
            metrics=_maybe_corrupt(dice, make_metrics(), 0.1, [None, {}]),
            run_tags=dice.choice([None, {"a": "ü"}]),
        )
        for i in range(60)
    ]


def _run_entries(dice):
    rows = [
        dict(
            entry_id=i,
            run_id=dice.choice(["run01", "run02", "run03", "run69", _run_id(dice)]),
            entry_kind=dice.choice(
                ["param", "metric", "metric", "tag", "Metric", "artifact"]
            ),
            entry_name=dice.choice(["rmse", "RMSE", "a"]),
            text_value=dice.choice([None, "", "x", "y"]),
            number_value=_maybe_corrupt(dice, float(i), 0.4),
            logged_at=at(minutes=dice.randrange(3)),
        )
        for i in range(120)
    ]
    return _with_duplicates(dice, rows)


def _registry_events(dice):
    stages = ["Staging", "Production"] * 4 + ["None", "Archived", "staging", None]
    return [
        dict(
            event_id=i,
            model_name=dice.choice([*MODELS, "a"]),
            event_time=at(minutes=dice.randrange(40)),
            event_kind=dice.choice(
                ["register"] * 3 + ["transition"] * 8 + ["delete", "rename"]
            ),
            version_no=dice.choice([None, -1, 0, *range(1, 9)]),
            stage=dice.choice(stages),
            archive_existing=dice.choice([None, True, False, False]),
            run_id=_maybe_corrupt(dice, _run_id(dice), 0.1, [None]),
            description=dice.choice([None, "text"]),
        )
        for i in range(220)
    ]


def _model_bundles(dice):
    def make_term():
        return dict(
            feature=dice.choice([*FEATURES, "hour", "gone", "target_price_1h", None]),
            center=_maybe_corrupt(dice, dice.gauss(100, 1), 0.3, [None]),
            spread=_maybe_corrupt(dice, dice.uniform(1, 3), 0.4, [None, 0.0]),
            weight=_maybe_corrupt(dice, dice.gauss(0, 1), 0.1, [None]),
        )

    return [
        dict(
            _series_key(dice.choice(SERIES[:4])),
            bundle_id=i,
            model_name=dice.choice(MODELS[:3]),
            run_id=_maybe_corrupt(dice, _run_id(dice), 0.1, [None]),
            model_type="ridge",
            saved_at=at(hours=dice.randrange(3)),
            intercept=dice.gauss(100, 1),
            terms=[make_term() for _ in range(dice.choice([0, 5, 9, 9, 9]))],
            metrics=dice.choice([None, {"rmse": NAN}, {"rmse": 1.0, "r2": 0.5}]),
        )
        for i in range(250)
    ]


def _scoring_requests(dice):
    def make_features(shift: float = 0):
        values = {name: round(dice.gauss(100 + shift, 1.5), 1) for name in FEATURES}
        values["constant"] = 0.1
        return {
            k: _maybe_corrupt(dice, v, 0.01)
            for k, v in values.items()
            if dice.random() < 0.7
        }

    rows = []
    for i in range(420):
        offset_s = dice.randrange(0, 2400, 10)
        features = _maybe_corrupt(
            dice,
            make_features(shift=6 * (600 < offset_s < 900)),
            0.15,
            [None, None, {}],
        )
        batches = [
            None,
            [],
            [None],
            [make_features() for _ in range(3)],
            [{}, make_features()],
        ]
        rows.append(
            dict(
                request_id=i,
                model_name=dice.choice([MODELS[0], *MODELS]),
                ts=at(seconds=offset_s),
                logged_at=at(hours=5),
                reset_no=3 if features == {} else offset_s // 1000,
                features=features,
                instances=(
                    dice.choice(batches) if features is None or i % 50 == 0 else None
                ),
            )
        )
    return _with_duplicates(dice, rows)


def _access_log(dice):
    rows = []
    for i in range(900):
        offset_s = dice.choice(
            [dice.randrange(0, 900, 5), dice.randrange(2700, 3400, 5)]
        )
        offset_s = 9_000 if i == 0 else offset_s
        endpoint = dice.choice(
            ["/predict"] * 4 + ["/metrics"] * 3 + ["/Predict", "/predict/", "/ü"]
        )
        duration_s = dice.choice(
            [0.01, 0.03, 0.25, 5.0, 12.0, 200.0] if offset_s < 300 else [0.01, 0.1]
        )
        prediction = dice.choice([95e3, 120e3, 70e3]) + 4e4 * (offset_s > 3000)
        rows.append(
            dict(
                line_id=i,
                model_name=MODELS[3] if i == 1 else dice.choice(MODELS[:3]),
                ts=at(seconds=offset_s, microseconds=dice.choice([0, 0, 0, 1, -1])),
                logged_at=at(hours=5),
                http_method=dice.choice(["POST", "POST", "post", "GET"]),
                endpoint=endpoint,
                status_code=_maybe_corrupt(dice, 200, 0.08, [None, 204, 399, 400, 500]),
                duration_s=_maybe_corrupt(
                    dice, duration_s, 0.1, [*SPECIAL_VALUES, 1e-9]
                ),
                prediction=(
                    _maybe_corrupt(dice, prediction, 0.1)
                    if endpoint == "/predict"
                    else None
                ),
            )
        )
    return _with_duplicates(dice, rows)


def _alert_webhooks(dice):
    def make_alert():
        labels = dict(alertname=dice.choice(["a", "A", "", None]))
        labels |= dice.choice([{}, {"severity": "warning"}, {"severity": "unknown"}])
        alert = dict(
            status=dice.choice(
                ["firing", "firing", "firing", "Firing", "resolved", None]
            ),
            labels=_maybe_corrupt(dice, labels, 0.1, [None, "text"]),
            annotations=dice.choice(
                [{}, {"summary": None}, {"summary": 'ü "q"\n'}, {"Summary": "x"}]
            ),
        )
        return _maybe_corrupt(dice, alert, 0.05, [{}])

    def make_payload():
        alerts = [make_alert() for _ in range(dice.randrange(4))]
        alerts = _maybe_corrupt(
            dice, alerts, 0.1, [None, "text", {}, [3], [None], [make_alert(), []]]
        )
        payload = json.dumps(
            dict(status=dice.choice(["firing", "", None]), alerts=alerts)
        )
        return _maybe_corrupt(
            dice, payload, 0.1, [None, "", "{}", "[]", payload[:-3], payload + "}"]
        )

    rows = [
        dict(
            webhook_id=i,
            model_name=MODELS[0] if i % 5 else MODELS[1],
            ts=at(
                minutes=dice.randrange(0, 120, 5), microseconds=dice.choice([0, 0, 1])
            ),
            payload=make_payload(),
        )
        for i in range(190)
    ]
    return _with_duplicates(dice, rows)
