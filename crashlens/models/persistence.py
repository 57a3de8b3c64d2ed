"""Save and load fitted classifiers of any supported type."""

import json
from dataclasses import asdict

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import SparkSession

from crashlens.models.classifiers import Classifier
from crashlens.models.forest import Forest
from crashlens.models.linear import LinearModel, LogisticModel
from crashlens.models.naive_bayes import ClassTotals, NaiveBayes
from crashlens.models.trees import DecisionTree
from crashlens.operators.frames import create_local_df

_CLASSIFIER_TYPES = {
    cls.__name__: cls
    for cls in (DecisionTree, Forest, LinearModel, LogisticModel, NaiveBayes)
}


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> None:
    """Write the classifier's fields as JSON, and any MLlib model in its native format."""
    if isinstance(classifier, DecisionTree):
        classifier.fitted.save(f"{path}/fitted")
        fields = {"features": classifier.features}
    else:
        fields = asdict(classifier)
    payload = json.dumps([type(classifier).__name__, fields])
    create_local_df(spark, [(payload,)], "value string").write.text(f"{path}/fields")


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    class_name, fields = json.loads(spark.read.text(f"{path}/fields").first().value)
    if _CLASSIFIER_TYPES[class_name] is DecisionTree:
        fields["fitted"] = DecisionTreeClassificationModel.load(f"{path}/fitted")
    elif _CLASSIFIER_TYPES[class_name] is NaiveBayes:
        fields["totals"] = ClassTotals(**fields["totals"])
    return _CLASSIFIER_TYPES[class_name](**fields)
