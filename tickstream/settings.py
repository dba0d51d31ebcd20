"""Job configuration, loaded from environment variables."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from tickstream.functions.times import duration_ms


@dataclass(frozen=True)
class WindowRule:
    """Window duration, slide interval and anomaly threshold (price range in percent) for trades."""

    duration: str = "30 seconds"
    slide: str = "10 seconds"
    threshold_pct: float = 0.3

    def __post_init__(self) -> None:
        if not 0 < self.slide_ms <= self.duration_ms:
            raise ValueError(
                f"the slide ({self.slide}) must be positive and at most "
                f"the window ({self.duration})"
            )

    @property
    def duration_ms(self) -> int:
        return duration_ms(self.duration)

    @property
    def slide_ms(self) -> int:
        return duration_ms(self.slide)


DEFAULT_RULE = WindowRule()
DEFAULT_LATENESS = "2 minutes"


def _parse_bool(text: str) -> bool:
    return text.lower() == "true"


def _parse_positive_int(text: str) -> int:
    number = int(text)
    if number < 1:
        raise ValueError("must be at least 1")
    return number


def _parse_duration(text: str) -> str:
    duration_ms(text)
    return text


def _parse_lateness(text: str) -> str | None:
    return None if text.lower() == "none" else _parse_duration(text)


def _setting_field(
    env_var: str, default: Any, parser: Callable[[str], Any] = str
) -> Any:
    return field(default=default, metadata={"variable": env_var, "read": parser})


@dataclass(frozen=True)
class Settings:
    """Settings for all jobs. Paths may be on any file system that Spark can access."""

    frame_source: str = _setting_field("FRAME_SOURCE", "data/frames")
    frames_as_text: bool = _setting_field("FRAMES_AS_TEXT", False, _parse_bool)
    trade_log: str = _setting_field("TRADE_LOG", "data/trade_log")
    log_partitions: int = _setting_field("LOG_PARTITIONS", 3, _parse_positive_int)
    kafka_servers: str | None = _setting_field("KAFKA_BOOTSTRAP_SERVERS", None)
    kafka_topic: str = _setting_field("KAFKA_TOPIC", "trades")
    batch_bytes: int | None = _setting_field(
        "MAX_BYTES_PER_TRIGGER", None, _parse_positive_int
    )
    batch_offsets: int | None = _setting_field(
        "MAX_OFFSETS_PER_TRIGGER", None, _parse_positive_int
    )
    ingest_trace: str | None = _setting_field("INGEST_TRACE", None)
    asset_csv: str = _setting_field("METADATA_CSV", "data/assets.csv")
    skip_assets: bool = _setting_field("SKIP_METADATA_JOIN", False, _parse_bool)
    metric_table: str = _setting_field("METRIC_TABLE", "data/metrics")
    alert_log: str = _setting_field("ALERT_LOG", "data/alerts")
    checkpoint_dir: str = _setting_field("CHECKPOINT_DIR", "checkpoints")
    window: str = _setting_field(
        "WINDOW_DURATION", DEFAULT_RULE.duration, _parse_duration
    )
    slide: str = _setting_field("WINDOW_SLIDE", DEFAULT_RULE.slide, _parse_duration)
    lateness: str | None = _setting_field(
        "WATERMARK_DELAY", DEFAULT_LATENESS, _parse_lateness
    )
    threshold_pct: float = _setting_field(
        "ANOMALY_THRESHOLD_PCT", DEFAULT_RULE.threshold_pct, float
    )
    row_limit: int = _setting_field("DASHBOARD_ROWS", 500, _parse_positive_int)
    horizon_seconds: int = _setting_field(
        "DASHBOARD_HORIZON_SECONDS", 120, _parse_positive_int
    )
    refresh_seconds: int = _setting_field(
        "DASHBOARD_REFRESH_SECONDS", 5, _parse_positive_int
    )
    database_url: str | None = _setting_field("DATABASE_URL", None)
    database_table: str = _setting_field("DATABASE_TABLE", "window_metrics")
    database_mode: str = _setting_field("DATABASE_MODE", "errorifexists")
    master: str | None = _setting_field("SPARK_MASTER", None)
    shuffle_partitions: int | None = _setting_field(
        "SHUFFLE_PARTITIONS", None, _parse_positive_int
    )

    def __post_init__(self) -> None:
        """Validate the window duration and slide interval before any job starts."""
        WindowRule(self.window, self.slide)

    @classmethod
    def from_env(cls, environ: Mapping[str, str] | None = None) -> Settings:
        """Parse settings from environment variables, using defaults for unset or blank values."""
        environ = os.environ if environ is None else environ
        overrides = {}
        for setting in fields(cls):
            env_var = setting.metadata["variable"]
            text = environ.get(env_var, "").strip()
            if not text:
                continue
            try:
                overrides[setting.name] = setting.metadata["read"](text)
            except ValueError as error:
                raise ValueError(
                    f"{env_var}={text!r} is not usable: {error}"
                ) from error
        return cls(**overrides)

    @property
    def rule(self) -> WindowRule:
        return WindowRule(self.window, self.slide, self.threshold_pct)

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.checkpoint_dir}/{job_name}"
