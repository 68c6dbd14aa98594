"""Evaluate models on held-out rides against simple baselines."""

import numpy as np
import pandas as pd
import pytest

from curbflow.models.card_payment import predict_card_payment
from curbflow.models.demand import forecast_area_demand
from curbflow.models.destinations import predict_dropoff_area
from curbflow.models.stands import place_taxi_stands
from curbflow.models.tariff import fit_fare_tariff
from curbflow.models.trip_time import predict_trip_time
from curbflow.models.unusual_rides import score_unusual_rides
from tests import samples
from tests.comparing import load_reference_rides

CUTOFF_TIME = pd.Timestamp("2024-03-04")


def to_pandas_by_offset(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("msg_offset").sort_index()


def split(rides: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rides[rides.pickup_at < CUTOFF_TIME], rides[rides.pickup_at >= CUTOFF_TIME]


def get_zone_ids(cells: pd.Series) -> pd.Series:
    return cells % 250 // 25 + 10 * (cells // 6250)


def test_tariff_is_recovered_exactly(spark, tmp_path):
    trips = [(miles, secs) for miles in (1, 2, 5) for secs in (120, 600)]
    rides = [
        samples.ride(
            n, secs=secs, trip_distance=miles, fare_amount=2.5 + 2 * miles + secs / 240
        )
        for n, (miles, secs) in enumerate(trips)
    ]
    rides.append(samples.ride(99, fare_amount=samples.NAN))
    fit = fit_fare_tariff(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    ).first()
    assert tuple(fit) == pytest.approx((6, 2.5, 2, 0.25, 0), abs=1e-6)


@pytest.mark.parametrize(
    "trips",
    [
        [(1, 60)],
        [(1, 60), (2, 600)],
        [(1, 70), (2, 140), (7, 490)],
        [(0.1, 60), (0.1, 90), (0.1, 99)],
    ],
)
def test_tariff_is_null_when_not_unique(spark, tmp_path, trips):
    rides = [
        samples.ride(n, secs=secs, trip_distance=miles, fare_amount=n + 3)
        for n, (miles, secs) in enumerate(trips)
    ]
    fit = fit_fare_tariff(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    ).first()
    assert tuple(fit) == (len(trips), None, None, None, None)


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_trip_time_mae_beats_median_baseline(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    valid_filter = "pickup_cell + dropoff_cell IS NOT NULL AND dropoff_s - pickup_s BETWEEN 60 AND 10800"
    rides = load_reference_rides(data_dir, valid_filter)
    train_secs, holdout_secs = (
        subset.dropoff_s - subset.pickup_s for subset in split(rides)
    )
    result = to_pandas_by_offset(predict_trip_time(spark, data_dir, str(tmp_path)))
    assert (
        result.actual_secs.to_dict() == holdout_secs.to_dict()
        and result.predicted_secs.between(1, 20000).all()
    )
    maes = (holdout_secs - result.predicted_secs).abs().mean(), (
        holdout_secs - train_secs.median()
    ).abs().mean()
    assert maes[0] < 0.4 * maes[1]
    assert tuple(
        spark.read.parquet(str(tmp_path / "report")).drop("commit").first()
    ) == pytest.approx(maes)


@pytest.mark.parametrize("data", ["small_data", "medium_data"])
def test_card_payment_model_meets_auc_and_calibration_thresholds(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    _, holdout = split(
        load_reference_rides(
            data_dir, "upper(trim(payment_type, ' ')) IN ('CRD', 'CSH')"
        )
    )
    result = to_pandas_by_offset(predict_card_payment(spark, data_dir, str(tmp_path)))
    assert (
        result.is_card.to_dict()
        == holdout.payment_type.str.upper().str.contains("CRD").to_dict()
    )
    num_card = result.is_card.sum()
    num_cash = (~result.is_card).sum()
    auc = (
        result.card_probability.rank()[result.is_card].sum()
        - num_card * (num_card + 1) / 2
    ) / (num_card * num_cash)
    assert auc > 0.7 and result.card_probability.between(0, 1).all()
    assert result.card_probability.mean() == pytest.approx(
        result.is_card.mean(), abs=0.05
    )
    assert spark.read.parquet(str(tmp_path / "report")).first().auc == pytest.approx(
        auc, abs=0.001
    )


def test_destination_top3_accuracy_beats_most_frequent_baseline(spark, medium_data):
    train, holdout = split(
        load_reference_rides(medium_data, "pickup_cell + dropoff_cell IS NOT NULL")
    )
    result = to_pandas_by_offset(predict_dropoff_area(spark, medium_data))
    predictions = result[["guess_1", "guess_2", "guess_3"]]
    assert (
        result.actual_zone.to_dict() == get_zone_ids(holdout.dropoff_cell).to_dict()
        and (predictions.nunique(axis=1) == 3).all()
    )
    top_zones = get_zone_ids(train.dropoff_cell).value_counts().index[:3]
    assert (
        predictions.eq(result.actual_zone, axis=0).any(axis=1).mean()
        > result.actual_zone.isin(top_zones).mean() + 0.05
    )


def test_demand_forecast_beats_seasonal_naive_and_mean_baselines(
    spark, medium_data, tmp_path
):
    rides = load_reference_rides(
        medium_data, "pickup_cell IS NOT NULL AND pickup_at IS NOT NULL"
    )
    zones = get_zone_ids(rides.pickup_cell)
    hours = (rides.pickup_at - CUTOFF_TIME) // pd.Timedelta(hours=1)
    known_zones = sorted(set(zones[hours < 0]))
    counts = pd.crosstab(zones, hours).reindex(
        index=known_zones, columns=range(-336, 168), fill_value=0
    )
    history = counts.values[:, :336]
    actuals = counts.values[:, 336:]
    result = (
        forecast_area_demand(spark, medium_data, str(tmp_path)).toArrow().to_pandas()
    )
    by_zone = result.pivot(index="zone_id", columns="hour_start")
    pickups = by_zone["pickups"]
    forecast = by_zone["forecast"]
    assert [*pickups.index] == [*counts.index] and pickups.columns[
        0
    ] == CUTOFF_TIME.tz_localize("UTC")
    assert (pickups.values == actuals).all() and (forecast.values >= 0).all()
    predictions = forecast.values, history[:, 168:], history.mean(axis=1, keepdims=True)
    mses = [((actuals - prediction) ** 2).mean() for prediction in predictions]
    assert mses[0] < 0.8 * mses[1] and mses[0] < mses[2]
    assert tuple(
        spark.read.parquet(str(tmp_path / "report")).drop("commit").first()
    ) == pytest.approx(mses)


def test_forecast_repeats_weekly_spike_but_ignores_one_off_spike(spark, tmp_path):
    spikes = {
        "2024-02-21 22:00:00": 3000,
        "2024-02-28 22:00:00": 3000,
        "2024-02-29 10:00:00": 3000,
    }
    baseline_times = [
        f"{hour:%Y-%m-%d %H:%M:%S}"
        for hour in pd.date_range(end=CUTOFF_TIME, periods=337, freq="h")
    ] * 5
    times = baseline_times + [
        time for time, size in spikes.items() for _ in range(size)
    ]
    rides = [samples.ride(n, pickuptime=time) for n, time in enumerate(times)]
    result = (
        forecast_area_demand(spark, samples.write_tables(tmp_path, taxi_rides=rides))
        .toArrow()
        .to_pandas()
    )
    forecast = result.set_index("hour_start").forecast
    assert (
        forecast["2024-03-06 22:00:00Z"] > 2000
        and forecast["2024-03-07 10:00:00Z"] < 20
    )


@pytest.mark.parametrize(
    "job, outputs, hidden",
    [
        (
            predict_trip_time,
            ["predicted_secs"],
            {"trip_time_in_secs": 1, "trip_distance": 9.0, "fare_amount": 1.0},
        ),
        (
            predict_card_payment,
            ["card_probability"],
            {"payment_type": "CSH", "tip_amount": 0.0, "total": 1.0},
        ),
        (
            predict_dropoff_area,
            ["guess_1", "guess_2", "guess_3"],
            {"dropofflon": -73.8, "trip_distance": 9.0},
        ),
    ],
)
def test_predictions_have_no_target_or_holdout_leakage(
    spark, small_data, tmp_path, job, outputs, hidden
):
    holdout_offsets = set(
        load_reference_rides(small_data, "pickup_at >= '2024-03-04'").index
    )
    dropped_offsets = set(sorted(holdout_offsets)[::2])
    rides = [
        r
        for r in samples.read_rows(small_data)
        if r["msg_offset"] not in dropped_offsets
    ]
    rides = [
        {**r, **hidden} if r["msg_offset"] in holdout_offsets else r for r in rides
    ]
    altered_dir = samples.write_tables(tmp_path, taxi_rides=rides)
    before, after = to_pandas_by_offset(job(spark, small_data)).align(
        to_pandas_by_offset(job(spark, altered_dir)), "inner"
    )
    assert len(after) > 200
    np.testing.assert_allclose(after[outputs], before[outputs], rtol=1e-6)


@pytest.mark.parametrize(
    "job",
    [
        predict_trip_time,
        predict_card_payment,
        predict_dropoff_area,
        forecast_area_demand,
    ],
)
def test_scores_edge_case_rides_with_single_training_ride(spark, tmp_path, job):
    holdout = [
        ride
        for ride in samples.generate_edge_case_rides(300)
        if (ride["pickuptime"] or "") > "2024-03-05"
    ]
    data_dir = samples.write_tables(
        tmp_path, taxi_rides=[samples.ride(1, -7 * 86400), *holdout]
    )
    result = job(spark, data_dir).toArrow().to_pandas().select_dtypes("number")
    assert len(result) > 100 and np.isfinite(result.values).all()


def assign_nearest_stands(
    points: np.ndarray, stands: np.ndarray
) -> tuple[np.ndarray, float]:
    squared_distances = (((points[:, None] - stands) * (84300, 111000)) ** 2).sum(
        axis=2
    )
    return squared_distances.argmin(axis=1), squared_distances.min(axis=1).sum()


@pytest.mark.parametrize("data", ["medium_data", "odd_data"])
def test_stands_are_near_pickup_centroids_and_beat_busiest_cell_baseline(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    rides = load_reference_rides(data_dir, "pickup_cell IS NOT NULL")
    points = rides[["pickuplon", "pickuplat"]].to_numpy(float)
    result = (
        place_taxi_stands(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["lon", "lat"])
    )
    stands = result[["lon", "lat"]].to_numpy()
    assignments, cost = assign_nearest_stands(points, stands)
    assert [*result.stand_no] == [*range(1, 21)] and [*result.pickups] == [
        *np.bincount(assignments)
    ]
    for stand_index, stand in enumerate(stands):
        assert (
            np.hypot(
                *(points[assignments == stand_index].mean(axis=0) - stand)
                * (84300, 111000)
            )
            <= 50.001
        )
    top_cells = rides.pickup_cell.value_counts().index[:20].to_numpy()
    centres = np.column_stack(
        [
            -74.0493 + 0.0014 * (top_cells % 250),
            40.999375 - 0.00125 * (top_cells // 250),
        ]
    )
    assert cost < 0.6 * assign_nearest_stands(points, centres)[1]


@pytest.mark.parametrize("distinct_points, stands", [(1, 1), (7, 7), (30, 20)])
def test_places_stands_when_all_pickups_share_one_cell(
    spark, tmp_path, distinct_points, stands
):
    rides = [
        samples.ride(n, pickuplat=40.7501 + n % distinct_points * 2e-5)
        for n in range(60)
    ]
    result = place_taxi_stands(
        spark, samples.write_tables(tmp_path, taxi_rides=rides)
    ).collect()
    assert len(result) == stands and sum(row.pickups for row in result) == 60


def test_extreme_values_get_high_but_finite_scores(spark, tmp_path):
    outliers = [samples.ride(100, total=-1e30), samples.ride(101, trip_distance=3e38)]
    rides = [*map(samples.ride, range(100)), *outliers]
    result = to_pandas_by_offset(
        score_unusual_rides(spark, samples.write_tables(tmp_path, taxi_rides=rides))
    )
    assert np.isfinite(result.score).all() and [*result[result.is_unusual].index] == [
        100,
        101,
    ]


def test_injected_anomalies_are_flagged_with_correct_reason(
    spark, medium_data, tmp_path
):
    # Each anomaly below is synthetic and keeps the ride's other fields consistent with it.
    def with_adjusted_total(ride: dict, **amounts: float) -> dict:
        return {
            **amounts,
            "total": ride["total"]
            + sum(amount - ride[name] for name, amount in amounts.items()),
        }

    def move_dropoff_near_pickup(ride: dict) -> dict:
        return {
            f"dropoff{axis}": 0.8 * ride[f"pickup{axis}"] + 0.2 * ride[f"dropoff{axis}"]
            for axis in ("lon", "lat")
        }

    injectors = {
        "detour": move_dropoff_near_pickup,
        "fare": lambda ride: with_adjusted_total(
            ride, fare_amount=3 * ride["fare_amount"]
        ),
        "tip": lambda ride: with_adjusted_total(
            ride, tip_amount=3 * ride["fare_amount"]
        ),
        "meter_clock": lambda ride: {
            "trip_time_in_secs": 3 * ride["trip_time_in_secs"]
        },
        "total": lambda ride: {"total": 2 * ride["total"]},
    }
    normal_rides = load_reference_rides(
        medium_data,
        "pickup_cell + dropoff_cell IS NOT NULL AND trip_distance BETWEEN 2 AND 9 AND tip_amount >= 0"
        " AND trip_time_in_secs = dropoff_s - pickup_s AND fare_amount BETWEEN 5 AND finite_total",
    )
    reasons = dict(zip(normal_rides.index[::50], [*injectors] * 30))
    rides = samples.read_rows(medium_data)
    altered_rides = [
        (
            {**r, **injectors[reasons[r["msg_offset"]]](r)}
            if r["msg_offset"] in reasons
            else r
        )
        for r in rides
    ]
    result = to_pandas_by_offset(
        score_unusual_rides(
            spark, samples.write_tables(tmp_path, taxi_rides=altered_rides)
        )
    )
    injected = result.loc[[*reasons]]
    assert len(result) == len(rides) and np.isfinite(result.score).all()
    assert (
        injected.is_unusual.mean() > 0.95
        and (injected.main_reason == [*reasons.values()]).mean() > 0.9
    )
    assert result.drop(index=[*reasons]).is_unusual.mean() < 0.06
