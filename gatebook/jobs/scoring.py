"""Jobs that train the login failure model once and use it to score later attempts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from gatebook.functions.times import EPOCH, to_micros
from gatebook.models import failures
from gatebook.plans.scratch import materialize, scratch_scope
from gatebook.sources.batches import UNPARTITIONED, AppendTable
from gatebook.sources.files import read_files
from gatebook.sources.warehouse import Warehouse

_TOTALS_SCHEMA = "user_id bigint, ip_address string, attempts bigint, failures bigint, last_failure bigint, last_success bigint"


def train_failure_model(
    warehouse: Warehouse, model_path: str, cutoff: datetime
) -> None:
    """Train the model on attempts before ``cutoff`` and save it to the new directory ``model_path``."""
    with scratch_scope():
        examples = failures.failure_examples(
            warehouse.login_logs(end=cutoff), warehouse.users()
        )
        failures.train_failure_model(materialize(examples), model_path)


def score_attempts(
    warehouse: Warehouse,
    model_path: str,
    output: str,
    since: datetime,
    totals_path: str | None = None,
) -> DataFrame:
    """Write the failure probability of each attempt at or after ``since`` to the new directory ``output``.

    Earlier attempts contribute only as aggregated totals. If ``totals_path`` is set, the totals are persisted and each
    run reads only the days since the previous run. Late-arriving attempts for earlier days are then not counted.
    """
    prior_totals = _get_totals_before(warehouse, since, totals_path)
    with scratch_scope():
        examples = failures.failure_examples(
            warehouse.login_logs(start=since), warehouse.users(), prior_totals
        )
        scores = failures.score_failures(examples, model_path)
        scores.write.parquet(output)
    return read_files(warehouse.spark, output, scores.schema)


def _get_totals_before(
    warehouse: Warehouse, end: datetime, path: str | None
) -> DataFrame:
    """Return the totals before ``end``. Persisted totals use their end time, in microseconds, as the batch id."""
    if path is None:
        return failures.failure_totals(warehouse.login_logs(end=end))
    table = AppendTable(warehouse.spark, path, _TOTALS_SCHEMA)
    batch_id = to_micros(end - EPOCH)
    start = max(
        (
            EPOCH + timedelta(microseconds=stored_id)
            for stored_id in table.batches()
            if stored_id < batch_id
        ),
        default=None,
    )
    table.write(
        failures.failure_totals(
            warehouse.login_logs(start, end), table.read(before=batch_id)
        ),
        batch_id,
        [UNPARTITIONED],
    )
    return table.read_batch(batch_id)
