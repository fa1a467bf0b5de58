"""MLlib pipeline stages for the fraud model.

Fitted models contain only built-in stages, so any Spark application can load them.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.param.shared import HasHandleInvalid, HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fraudsieve.operators.encoding import count_categories
from fraudsieve.operators.sampling import SEED
from fraudsieve.schema import CATEGORIES, NUMERIC_FEATURES

# Session config key and default. Vocabularies are stored in the model, with one slot per value.
MAX_VOCABULARY = ("spark.fraudsieve.maxVocabulary", "100000")

_INDEXER_MODEL_CLASS = "org.apache.spark.ml.feature.StringIndexerModel"


class CategoryIndexer(
    Estimator,
    HasInputCols,
    HasOutputCols,
    HasHandleInvalid,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Estimator that fits a ``StringIndexerModel`` with labels in descending frequency order.

    Unlike ``StringIndexer``, it counts with a distributed aggregation, checks a vocabulary's
    size before collecting it, and breaks ties by code point.
    """

    def __init__(self, **params):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> StringIndexerModel:
        columns = self.getInputCols()
        counts = count_categories(dataset, columns).orderBy(
            desc("row_count"), "category"
        )
        limit = int(dataset.sparkSession.conf.get(*MAX_VOCABULARY))
        rows = counts.limit(limit + 1).collect()
        if len(rows) > limit:
            raise ValueError(
                f"{columns} have over {limit} values; raise {MAX_VOCABULARY[0]}"
            )
        labels = [
            [row.category for row in rows if row.column_name == name]
            for name in columns
        ]
        return (
            _indexer_model(dataset.sparkSession, labels)
            .setInputCols(columns)
            .setOutputCols(self.getOutputCols())
            .setHandleInvalid(self.getHandleInvalid())
        )


def index_categories(
    columns: Sequence[str] = CATEGORIES, handle_invalid: str = "error"
) -> CategoryIndexer:
    """Build an indexer that adds ``<column>_index`` for each column.

    With ``handle_invalid="keep"``, null and unseen values share one extra index.
    """
    return CategoryIndexer(
        inputCols=list(columns),
        outputCols=[f"{name}_index" for name in columns],
        handleInvalid=handle_invalid,
    )


def index_label(
    column: str = "flagged_fraud", handle_invalid: str = "error"
) -> CategoryIndexer:
    """Build an indexer that adds ``label``, with one class per distinct string.

    Index 0 is the most frequent value, which is not necessarily "no".
    """
    return CategoryIndexer(
        inputCols=[column], outputCols=["label"], handleInvalid=handle_invalid
    )


def one_hot(
    columns: Sequence[str] = CATEGORIES, handle_invalid: str = "error"
) -> Pipeline:
    """Build a pipeline that indexes string columns and adds a sparse ``<column>_vector`` for each.

    ``k`` values produce ``k - 1`` slots, and the least frequent is encoded as all zeros. With
    ``handle_invalid="keep"`` they produce ``k`` slots, and null or unseen values are all zeros.
    """
    # MLlib names each slot after its value and rejects an empty name, so values get a prefix.
    tag_sql = ", ".join(f"concat('=', `{name}`) AS `{name}_tag`" for name in columns)
    indexer = index_categories([f"{name}_tag" for name in columns], handle_invalid)
    encoder = OneHotEncoder(
        inputCols=indexer.getOutputCols(),
        outputCols=[f"{name}_vector" for name in columns],
    )
    return Pipeline(
        stages=[
            SQLTransformer(statement=f"SELECT *, {tag_sql} FROM __THIS__"),
            indexer,
            encoder,
        ]
    )


def assemble_features(
    columns: Sequence[str], handle_invalid: str = "error"
) -> VectorAssembler:
    """Build an assembler that combines numeric and vector columns into unscaled ``features``.

    A row containing a null raises an error or is skipped, depending on ``handle_invalid``.
    """
    if handle_invalid not in ("error", "skip"):
        raise ValueError(
            "handle_invalid must be 'error' or 'skip', since no classifier takes NaN"
        )
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=handle_invalid
    )


def random_forest(
    label: str = "label", seed: int = SEED, **params
) -> RandomForestClassifier:
    """Build a seeded random forest, by default with 20 trees of depth 5, Gini impurity and 32 bins.

    It caches each row's node ID between levels instead of sending the partial trees to executors
    and traversing them again. For deep trees, this fits the same forest in under half the time.
    """
    return RandomForestClassifier(
        labelCol=label, seed=seed, **({"cacheNodeIds": True} | params)
    )


def feature_pipeline(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORIES,
    handle_invalid: str = "keep",
) -> Pipeline:
    """Build the ``features`` pipeline: numeric inputs, then one-hot encoded categorical inputs."""
    encoders = one_hot(categorical, handle_invalid).getStages() if categorical else []
    assembler = assemble_features(
        [*numeric, *(f"{name}_vector" for name in categorical)]
    )
    return Pipeline(stages=[*encoders, assembler])


def fraud_pipeline(
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORIES,
    forest: Estimator | None = None,
    handle_invalid: str = "keep",
) -> Pipeline:
    """Chain the encoders and classifier, so vocabularies are fitted on training rows only."""
    features = feature_pipeline(numeric, categorical, handle_invalid)
    return Pipeline(stages=[*features.getStages(), forest or random_forest()])


def feature_slots(model: PipelineModel) -> list[tuple[str, str | None]]:
    """Return the input column and category (None unless one-hot) of each feature vector slot."""
    categories_by_col: dict[str, list[str]] = {}
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            end = None if stage.getHandleInvalid() == "keep" else -1
            for name, tags in zip(stage.getInputCols(), stage.labelsArray, strict=True):
                categories_by_col[f"{name.removesuffix('_tag')}_vector"] = [
                    tag[1:] for tag in tags[:end]
                ]
        elif isinstance(stage, VectorAssembler):
            return [
                (name.removesuffix("_vector"), category)
                for name in stage.getInputCols()
                for category in categories_by_col.get(name, [None])
            ]
    raise ValueError("The model has no stage that assembles features")


def join_forests(
    estimator: RandomForestClassifier, models: Sequence[RandomForestClassificationModel]
) -> RandomForestClassificationModel:
    """Merge the trees of ``models``, in order, into one MLlib model with ``estimator``'s params.

    PySpark has no public constructor for this; the PySpark version constraint guards the private
    API used instead.
    """
    package = SparkSession.active()._jvm.org.apache.spark.ml.classification
    trees = [tree for model in models for tree in model._java_obj.trees()]
    java_model = package.RandomForestClassificationModel(
        estimator.uid,
        estimator._new_java_array(trees, package.DecisionTreeClassificationModel),
        models[0].numFeatures,
        models[0].numClasses,
    )
    return RandomForestClassificationModel(java_model).copy(estimator.extractParamMap())


def _indexer_model(
    spark: SparkSession, vocabularies: list[list[str]]
) -> StringIndexerModel:
    """Build the model with private MLlib APIs, guarded by the PySpark version constraint.

    The public ``from_arrays_of_labels`` pads vocabularies of unequal length with nulls.
    """
    string_class = spark._jvm.java.lang.String
    labels = StringIndexerModel._new_java_array(
        [[] for _ in vocabularies], string_class
    )
    for i, vocabulary in enumerate(vocabularies):
        labels[i] = StringIndexerModel._new_java_array(vocabulary, string_class)
    return StringIndexerModel._create_from_java_class(_INDEXER_MODEL_CLASS, labels)
