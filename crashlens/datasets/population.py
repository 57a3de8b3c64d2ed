"""Model input from all labelled casualties, with no sampling and no fitting on test rows."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from crashlens.datasets.joined import ACCIDENT_YEAR, join_labelled_casualties
from crashlens.design import STANDARD, StudyDesign
from crashlens.functions.sql import quote
from crashlens.models.scorer import Scorer
from crashlens.models.training import TrainingSet
from crashlens.operators.frames import count_patterns
from crashlens.operators.sampling import IS_TRAIN, train_test_split
from crashlens.schema import ACCIDENT_KEY, JOINED_KEY, Reports
from crashlens.sources.storage import checkpoint, materialize


def split_casualties(reports: Reports, design: StudyDesign = STANDARD) -> DataFrame:
    """Return labelled casualties with `accident_year` and a `split` assigned per accident."""
    accidents_with_year = reports.accidents.selectExpr("*", ACCIDENT_YEAR)
    accidents = train_test_split(
        accidents_with_year, ACCIDENT_KEY, design.train_share, design.split_seed
    )
    return join_labelled_casualties(reports._replace(accidents=accidents))


@dataclass(frozen=True)
class Population:
    """The materialized output of `split_casualties` and a scorer fitted on its train split.

    Each row of `raw` represents `weight` casualties. Both constructors run the joins exactly once.
    """

    raw: DataFrame
    weight: str
    design: StudyDesign

    @classmethod
    def by_casualty(
        cls, casualties: DataFrame, *extra_columns: str, design: StudyDesign = STANDARD
    ) -> "Population":
        """Build a population with one row per casualty, including its keys and `extra_columns`."""
        columns = (*JOINED_KEY, *extra_columns, "label", "split", *design.features)
        raw_df = materialize(casualties.selectExpr(*map(quote, columns)), "population")
        return cls(raw_df, "1", design)

    @classmethod
    def by_pattern(
        cls, casualties: DataFrame, *extra_columns: str, design: StudyDesign = STANDARD
    ) -> "Population":
        """Build a population of row counts grouped by features, label, split and `extra_columns`.

        This is much smaller than `by_casualty` and sufficient for jobs that only fit and count.
        """
        raw_df = checkpoint(
            count_patterns(
                casualties, (*extra_columns, "label", "split", *design.features)
            )
        )
        return cls(raw_df, "n_rows", design)

    @cached_property
    def scorer(self) -> Scorer:
        return Scorer.fit(self.raw.filter(IS_TRAIN), self.weight, self.design)

    @property
    def rows(self) -> DataFrame:
        """`raw` with cleaned features."""
        return self.scorer.clean(self.raw)

    def training(self) -> TrainingSet:
        return TrainingSet.of(
            self.rows.filter(IS_TRAIN), self.design.features, self.weight
        )

    def scored(self) -> DataFrame:
        """Return the rows with `p_nonfatal` and `prediction` columns added."""
        return self.scorer.score(self.raw)
