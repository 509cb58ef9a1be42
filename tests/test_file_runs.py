"""A run from two CSV files and a settings file; its model is found again through the metrics row. All orders are made up."""

import json
import random

import pytest

from comeback.plans import  model_jobs
from comeback.sources.schemas import ORDER_COLUMNS

SETTINGS = {
    "model_of_selection": "XGBClassifier", "DEFAULT_MODEL": "Baseline", "random_seed": 3, "split_data": "normal", "early_stopping_rounds": 2,
    "balance_classes": False, "INF_TIME_TO_NEXT_ORDER": 9000, "VALIDATION_DATA_SIZE": 0.3, "COUNT_FAILED_ORDERS": True,
}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    folder, rng = tmp_path_factory.mktemp("files"), random.Random(1)
    orders = [",".join(ORDER_COLUMNS)]
    for customer in range(80):
        for rank in range(1, 1 + rng.choice([1, 1, 2, 5])):
            orders.append(f"{customer:05},2016-{rng.randint(1, 12):02}-{rng.randint(1, 28):02},{rng.randint(0, 23)},{rank},0,0.0,1.0,{rng.randint(5, 40)}.5,1,2,{rng.randint(1, 2)},4,5")
    orders.append("99999,2016-05-05,1,1,0,0.0,1.0,n/a,1,2,3,4,5")  # broken on purpose
    (folder / "orders.csv").write_text("\n".join(orders))
    (folder / "labels.csv").write_text("\n".join(["customer_id,is_returning_customer", *(f"{c:05},{c % 2}" for c in range(80)), "99999,1"]))
    return folder


def settings_file(folder, name, **changes):
    given = SETTINGS | {"TRAINING_DATA_PATH": str(folder / "orders.csv"), "TESTING_DATA_PATH": str(folder / "labels.csv")} | changes
    (folder / name).write_text(json.dumps({key: value for key, value in given.items() if value is not None}, indent=1))
    return str(folder / name)


def test_best_run(spark):
    columns = "run_id string, model_name string, auc double, model_path string"
    runs = [("a", "LogisticRegression", 0.7, "x"), ("b", "XGBClassifier", 0.7, "y"), ("c", "XGBClassifier", None, "z"), ("d", "Baseline", 0.9, None)]
    assert model_jobs.best_run(spark.createDataFrame(runs, columns)).run_id == "b"
    assert model_jobs.best_run(spark.createDataFrame(runs[2:], columns)).run_id == "c"
