"""Model registry backed by a store. A failed training run leaves the last published model in place."""

from pyspark.ml import PipelineModel

from answergauge.errors import MissingTableError
from answergauge.sources.store import Store


def publish_model(store: Store, name: str, model: PipelineModel | None) -> None:
    """Publish a model as the current version of ``name``. ``None`` records that no model could be trained."""
    model_dir = None
    if model:
        model_dir = store.unused_folder(name)
        model.save(f"{store.root}/{model_dir}")
    store.notes.setdefault("models", {})[name] = model_dir
    store.publish()


def load_model(store: Store, name: str) -> PipelineModel | None:
    """Load the current version of the named model."""
    model_dirs = store.notes.get("models", {})
    if name not in model_dirs:
        raise MissingTableError(
            f"no model {name} has been published under {store.root}"
        )
    return (
        PipelineModel.load(f"{store.root}/{model_dirs[name]}")
        if model_dirs[name]
        else None
    )
