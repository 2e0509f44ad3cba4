import pytest

from holdover import Schedule
from holdover.functions.clock import parse_duration_ms


@pytest.mark.parametrize(("slide_s", "horizon_s"), [(10, 60), (25, 75), (120, 120)])
def test_remember_duration_is_rounded_up_to_whole_ticks(slide_s, horizon_s):
    assert Schedule(1000 * slide_s).clock(0).horizon_ticks * slide_s == horizon_s


def test_first_tick_is_the_next_multiple_of_the_interval():
    clock = Schedule(10_000).clock(123_456)
    assert (clock.time_of(1), clock.cutoff_ms) == (130_000, 123_456)
    assert [clock.ticks_elapsed(time_ms) for time_ms in (0, 129_999, 130_000)] == [
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    ("extra", "remember_s"),
    [
        ({}, 60),
        ({"spark.streaming.minRememberDuration": "2min"}, 120),
        (
            {
                "spark.streaming.minRememberDuration": "2min",
                "spark.holdover.minRememberDuration": "90",
            },
            90,
        ),
    ],
)
def test_holdover_remember_duration_overrides_spark_streaming_setting(
    extra, remember_s
):
    assert Schedule.from_settings(
        {"spark.holdover.interval": "5s", **extra}
    ) == Schedule(5_000, remember_s)


@pytest.mark.parametrize("text", ["", "-1s", "1.5h", "3 weeks"])
def test_malformed_durations_are_rejected(text):
    with pytest.raises(ValueError):
        parse_duration_ms(text)


def test_interval_must_be_positive():
    with pytest.raises(ValueError):
        Schedule(0)
