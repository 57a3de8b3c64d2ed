"""Severity study configuration: label, features, sampling and train/test split."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from crashlens.schema import MISSING_CODE

FATAL, NONFATAL = 0, 1
LABELS = (FATAL, NONFATAL)

SEVERITY = "accident_severity"

# Maps recorded severity (1 fatal, 2 serious, 3 slight) to its label.
SEVERITY_LABELS = {1: FATAL, 2: NONFATAL, 3: NONFATAL}

# Model input columns, in feature vector order.
FEATURES = (
    "number_of_vehicles",
    "number_of_casualties",
    "first_road_class",
    "speed_limit",
    "junction_detail",
    "light_conditions",
    "urban_or_rural_area",
    "did_police_officer_attend_scene_of_accident",
    "junction_location",
    "skidding_and_overturning",
    "hit_object_off_carriageway",
)

# Detail codes collapsed to 1, so the models see a presence indicator instead of a category.
PRESENCE_CODES = {
    "junction_detail": range(1, 10),
    "junction_location": range(1, 9),
    "skidding_and_overturning": range(1, 6),
    "hit_object_off_carriageway": (MISSING_CODE, *range(1, 12)),
}


@dataclass(frozen=True)
class StudyDesign:
    """Settings for a study. The defaults define the standard severity study."""

    features: Sequence[str] = FEATURES
    presence_codes: Mapping[str, Sequence[int]] = field(
        default_factory=PRESENCE_CODES.copy
    )
    nonfatal_fraction: float = 0.02
    sample_seed: int = 0
    train_share: float = 0.7
    split_seed: int = 123
    correlation_threshold: float = 0.14
    clusters: int = 3
    cluster_seed: int = 1234
    anomaly_bound: float = 5.0

    @property
    def collapsed_features(self) -> dict[str, list[int]]:
        """The presence codes of the features in use."""
        codes = self.presence_codes
        return {name: list(codes[name]) for name in self.features if name in codes}


STANDARD = StudyDesign()
