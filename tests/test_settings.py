import pytest

from tickstream.functions.times import duration_ms
from tickstream.settings import Settings, WindowRule


def test_blank_and_missing_env_vars_use_defaults():
    assert (
        Settings.from_env({"WINDOW_DURATION": "  ", "WATERMARK_DELAY": ""})
        == Settings()
    )
    assert Settings().rule == WindowRule("30 seconds", "10 seconds", 0.3)
    assert Settings().lateness == "2 minutes"


def test_env_vars_are_parsed_to_field_types():
    settings = Settings.from_env(
        {
            "SKIP_METADATA_JOIN": "TRUE",
            "ANOMALY_THRESHOLD_PCT": "0.5",
            "LOG_PARTITIONS": "12",
            "WATERMARK_DELAY": "none",
        }
    )
    expected = Settings(
        skip_assets=True, threshold_pct=0.5, log_partitions=12, lateness=None
    )
    assert settings == expected


@pytest.mark.parametrize(
    "variable, text",
    [
        ("WINDOW_SLIDE", "soon"),
        ("ANOMALY_THRESHOLD_PCT", "high"),
        ("DASHBOARD_ROWS", "0"),
    ],
)
def test_invalid_value_error_includes_env_var_name(variable, text):
    with pytest.raises(ValueError, match=variable):
        Settings.from_env({variable: text})


def test_slide_cannot_exceed_window_duration():
    with pytest.raises(ValueError, match="slide"):
        WindowRule("10 seconds", "1 minute")
    with pytest.raises(ValueError, match="slide"):
        Settings.from_env({"WINDOW_SLIDE": "1 minute"})


def test_parses_duration_with_multiple_units():
    assert duration_ms("1 Minute 1.5 seconds") == 61_500
