"""The deployable model: cleaning rules and a classifier, fitted and saved together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from crashlens.design import LABELS, STANDARD, StudyDesign
from crashlens.functions.codes import collapse
from crashlens.functions.sql import array, case_when
from crashlens.functions.statistics import most_frequent, total
from crashlens.models.classifiers import Classifier
from crashlens.models.naive_bayes import PARAMETERS_DDL, ClassTotals, NaiveBayes
from crashlens.models.persistence import load_classifier, save_classifier
from crashlens.operators.cleaning import collapse_codes, fill_invalid
from crashlens.operators.frames import create_local_df, summarize
from crashlens.operators.profiling import label_counts, pad_missing_features
from crashlens.sources.storage import create_once, exists

_STORED_DDL = f"{PARAMETERS_DDL}, slot int, fill_value int, presence_codes array<int>"


@dataclass(frozen=True)
class Scorer:
    """Cleans and scores raw joined reports.

    If `classifier` is not set, it defaults to naive Bayes built from `totals`, with equal priors
    so that the minority (fatal) class is not ignored.
    """

    fills: dict[str, int]
    presence_codes: Mapping[str, Sequence[int]]
    totals: ClassTotals
    classifier: Classifier | None = None

    @classmethod
    def fit(
        cls, train_df: DataFrame, weight: str = "1", design: StudyDesign = STANDARD
    ) -> "Scorer":
        """Fit a scorer on labelled rows with raw features, in a single pass.

        A feature's fill value is the mode of its non-negative values, or 0 if it has none. Its
        cleaned sum is the sum of its valid values plus the fill value times the invalid row count.
        """
        features = tuple(design.features)
        codes = design.collapsed_features
        flag_exprs = {name: collapse("code", values) for name, values in codes.items()}
        cleaned_expr = case_when("feature", flag_exprs, otherwise="code")
        is_valid = "code >= 0"
        count_cols = ("fatal_rows", "nonfatal_rows")
        stats_df = summarize(
            pad_missing_features(label_counts(train_df, features, weight), features),
            ["feature"],
            f"coalesce({most_frequent('code', ' + '.join(count_cols), is_valid)}, 0) AS fill",
            f"{array(total(col) for col in count_cols)} AS all_rows",
            f"{array(total(col, is_valid) for col in count_cols)} AS valid_rows",
            f"{array(total(f'{col} * {cleaned_expr}', is_valid) for col in count_cols)} AS valid_sums",
        )
        stats_by_feature = {row.feature: row for row in stats_df.collect()}

        def compute_cleaned_sum(feature: str, label: int) -> int:
            row = stats_by_feature[feature]
            fill_value = 1 if row.fill in codes.get(feature, ()) else row.fill
            return row.valid_sums[label] + fill_value * (
                row.all_rows[label] - row.valid_rows[label]
            )

        sums = tuple(
            tuple(compute_cleaned_sum(name, label) for name in features)
            for label in LABELS
        )
        totals = ClassTotals(
            features, tuple(stats_by_feature[features[0]].all_rows), sums
        )
        return cls(
            {name: stats_by_feature[name].fill for name in features}, codes, totals
        )

    @property
    def model(self) -> Classifier:
        return self.classifier or self._naive_bayes

    @property
    def _naive_bayes(self) -> NaiveBayes:
        return NaiveBayes(self.totals, equal_priors=True)

    def using(self, classifier: Classifier) -> "Scorer":
        """Return a copy using `classifier`, which must be fitted on data cleaned by this scorer."""
        return replace(self, classifier=classifier)

    def clean(self, df: DataFrame) -> DataFrame:
        """Impute null and negative feature values, then collapse detail codes to presence flags."""
        return collapse_codes(fill_invalid(df, self.fills), self.presence_codes)

    def score(self, df: DataFrame) -> DataFrame:
        """Clean the features and add `p_nonfatal` and `prediction`, without a shuffle.

        A support vector machine does not output probabilities, so its `p_nonfatal` is null.
        """
        scored_df = self.model.score(self.clean(df))
        if "p_nonfatal" in scored_df.columns:
            return scored_df
        return scored_df.selectExpr("*", "double(NULL) AS p_nonfatal")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scorer to the directory `path`, which must not already exist."""
        indices = {feature: index for index, feature in enumerate(self.totals.features)}
        rows = [
            (
                label,
                name,
                *values,
                indices[name],
                self.fills[name],
                self.presence_codes.get(name),
            )
            for label, name, *values in self._naive_bayes.parameters()
        ]

        def write(output_dir: str) -> None:
            create_local_df(spark, rows, _STORED_DDL).coalesce(1).write.parquet(
                f"{output_dir}/features"
            )
            if self.classifier:
                save_classifier(spark, self.classifier, f"{output_dir}/classifier")

        if not create_once(spark, path, write):
            raise FileExistsError(path)

    @staticmethod
    def stored(spark: SparkSession, path: str) -> DataFrame:
        return spark.read.schema(_STORED_DDL).parquet(f"{path}/features")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorer":
        rows = sorted(cls.stored(spark, path).collect(), key=lambda row: row.slot)
        fill_values = {row.feature: row.fill_value for row in rows}
        codes = {
            row.feature: row.presence_codes
            for row in rows
            if row.presence_codes is not None
        }
        scorer = cls(
            fill_values, codes, ClassTotals.from_parameters(list(fill_values), rows)
        )
        if exists(spark, f"{path}/classifier"):
            return scorer.using(load_classifier(spark, f"{path}/classifier"))
        return scorer
