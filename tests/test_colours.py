"""Tests for colour conversions against reference values and classifier accuracy on held-out votes."""

import colorsys
import itertools
from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import count, count_distinct, expr

from tallymill.jobs.colours import studies
from tallymill.jobs.colours.model import (
    fit_classifier,
    predict_colour_names,
    split_and_count_votes,
    validation_metrics,
)
from tallymill.jobs.colours.votes import colour_random_split
from tallymill.operators.colour_spaces import with_hsv, with_lab, with_rgb
from tallymill.sources.tables import read_table
from tallymill.streaming.colour_scoring import stream_colour_scoring
from tests.support import (
    assert_rows_equal,
    read_output_lines,
    collect_rows,
    read_table_rows,
    write_csv_file,
)

RGB_GRID = list(itertools.product([0, 3, 11, 128, 254, 255], repeat=3))


def read_valid_votes(data_dir):
    return [
        row[:4]
        for row in read_table_rows(data_dir, "colour_votes")
        if all(0 <= channel <= 255 for channel in row[:3])
    ]


@pytest.fixture
def folder(small_sample_dir, tmp_path):
    return write_csv_file(
        tmp_path / "votes" / "votes.csv",
        read_table_rows(small_sample_dir, "colour_votes"),
    )


def test_lab_from_normalised_rgb_matches_reference_values(spark):
    rows = [
        ("red", 1.0, 0.0, 0.0),
        ("black", 0.0, 0.0, 0.0),
        ("too bright", 1.5, 0.0, 0.0),
    ]
    colours_df = spark.createDataFrame(
        rows, "name string, x double, y double, z double"
    )
    lab_df = with_lab(
        colours_df,
        ["x", "y", "z"],
        ["l", "a", "b"],
        passthrough=["name"],
        channel_max=1,
    )
    assert lab_df.columns == ["name", "l", "a", "b"]
    expected = [
        ("red", 53.2406, 80.0923, 67.2028),
        ("black", 0.0, 0.0, 0.0),
        ("too bright", None, None, None),
    ]
    assert_rows_equal(lab_df, expected, tolerance=1e-5)


def test_rgb_to_lab_round_trip(spark):
    lab_df = with_lab(spark.createDataFrame(RGB_GRID, "r int, g int, b int"))
    round_trip_df = with_rgb(lab_df, outputs=["r2", "g2", "b2"]).drop(
        "lab_l", "lab_a", "lab_b"
    )
    assert_rows_equal(
        round_trip_df,
        [(*colour, *map(float, colour)) for colour in RGB_GRID],
        tolerance=1e-6,
    )


def test_hsv_matches_colorsys(spark):
    expected = [
        (*colour, *colorsys.rgb_to_hsv(*(channel / 255 for channel in colour)))
        for colour in RGB_GRID
    ]
    assert_rows_equal(
        with_hsv(spark.createDataFrame(RGB_GRID, "r int, g int, b int")), expected
    )


def test_random_split_preserves_votes_and_train_ratio_per_label(spark, any_dir):
    rows = collect_rows(colour_random_split(spark, any_dir))
    assert Counter(row[:5] for row in rows) == Counter(
        read_table_rows(any_dir, "colour_votes")
    )
    train_counts = Counter(row[3] for row in rows if row[5] == "train")
    for label, n in Counter(row[3] for row in rows).items():
        assert train_counts[label] == pytest.approx(0.75 * n, abs=2.5 * n**0.5)


def test_edge_case_predictions_use_only_training_labels(spark, awkward_dir):
    rows = collect_rows(studies.colour_classifier_lab(spark, awkward_dir))
    assert Counter(row[:4] for row in rows) == Counter(read_valid_votes(awkward_dir))
    assert {row[5] for row in rows} <= {row[3] for row in rows if row[4] == "train"}


@pytest.mark.parametrize("n_words", [1, 2])
def test_classifier_fits_one_or_two_labels(spark, n_words):
    votes = [(0, 0, 0, "black"), (255, 0, 0, "red")][:n_words]
    colours_df = spark.createDataFrame(votes * 20, "r int, g int, b int, word string")
    predictions_df = predict_colour_names(
        fit_classifier(split_and_count_votes(colours_df, seed=1), "rgb"), colours_df
    )
    assert_rows_equal(predictions_df.drop("word").distinct(), votes)


@pytest.mark.parametrize(
    "query", [studies.colour_classifier_rgb, studies.colour_classifier_lab]
)
def test_classifiers_meet_validation_accuracy_threshold(spark, small_sample_dir, query):
    rows = collect_rows(query(spark, small_sample_dir))
    assert Counter(row[:4] for row in rows) == Counter(
        read_valid_votes(small_sample_dir)
    )
    assert len({(*row[:3], row[5]) for row in rows}) == len({row[:3] for row in rows})
    is_correct = [
        label == predicted
        for *_, label, split, predicted in rows
        if split == "validation"
    ]
    assert len(is_correct) == pytest.approx(len(rows) / 4, abs=2.5 * len(rows) ** 0.5)
    assert sum(is_correct) >= 0.65 * len(is_correct)


def test_unseen_validation_labels_do_not_affect_model(spark, small_sample_dir):
    counts_df = split_and_count_votes(
        read_table(spark, small_sample_dir, "colour_votes"), seed=1
    )
    relabelled_df = counts_df.withColumn(
        "word", expr("IF(split = 'train', word, 'unheard of')")
    )
    predictions_df = predict_colour_names(
        fit_classifier(relabelled_df, "rgb"), relabelled_df
    )
    assert_rows_equal(
        predictions_df.drop("word"),
        collect_rows(
            predict_colour_names(fit_classifier(counts_df, "rgb"), counts_df).drop(
                "word"
            )
        ),
    )
    assert predictions_df.agg(*validation_metrics()).first().accuracy == 0


def test_colour_spaces_are_compared_on_same_split(spark, sample_dir):
    metrics = {
        row.model: row
        for row in studies.colour_model_comparison(spark, sample_dir).collect()
    }
    assert {row.n_votes for row in metrics.values()} == {
        len(read_valid_votes(sample_dir))
    }
    assert len({row.n_validation for row in metrics.values()}) == 1
    assert (
        metrics["rgb"].accuracy >= 0.65
        and metrics["lab"].accuracy >= 0.65
        and metrics["hsv"].accuracy >= 0.4
    )


def test_confusion_matrix_is_complete_and_mostly_diagonal(spark, sample_dir):
    label_counts = Counter(row[3] for row in read_valid_votes(sample_dir))
    cells = studies.colour_confusion_matrix(spark, sample_dir).collect()
    assert sorted((cell.word, cell.predicted) for cell in cells) == sorted(
        itertools.product(label_counts, label_counts)
    )
    assert {cell.word: cell.word_votes for cell in cells} == label_counts
    for label, n in label_counts.items():
        assert sum(cell.n for cell in cells if cell.word == label) == pytest.approx(
            n / 4, abs=2.5 * n**0.5
        )
    assert sum(cell.n for cell in cells if cell.word == cell.predicted) >= 0.65 * sum(
        cell.n for cell in cells
    )


def test_prediction_grid_covers_lab_slice_and_classifies_green_cell(
    spark, small_sample_dir
):
    grid_df = studies.colour_prediction_grid(spark, small_sample_dir)
    validity_expr = "min(least(r, g, b)) >= 0 AND max(greatest(r, g, b)) <= 255 AND count(DISTINCT predicted) >= 4"
    summary_df = grid_df.groupBy("model").agg(
        count("*"), count_distinct("i", "j"), expr(validity_expr)
    )
    assert_rows_equal(
        summary_df, [(model, 256**2, 256**2, True) for model in ("rgb", "lab")]
    )
    cell_df = grid_df.filter("i = 32 AND j = 208").select("lab_a", "lab_b", "predicted")
    assert_rows_equal(
        cell_df, [(-100 + 200 * 32 / 255, -100 + 200 * 208 / 255, "green")] * 2
    )


def test_saved_lab_model_accepts_rgb_input(spark, folder, tmp_path):
    report = studies.run_colour_classifier(
        spark, folder, space="lab", model_folder=str(tmp_path / "model")
    )
    assert report["accuracy"] >= 0.65
    colours_df = spark.createDataFrame([(20, 40, 230)], "r int, g int, b int")
    assert (
        predict_colour_names(PipelineModel.load(str(tmp_path / "model")), colours_df)
        .first()
        .predicted
        == "blue"
    )


def test_comparison_and_grid_from_csv_files(spark, folder, tmp_path):
    assert set(studies.run_colour_model_comparison(spark, folder)) == {
        "rgb",
        "lab",
        "hsv",
    }
    studies.run_colour_prediction_grid(
        spark, folder, str(tmp_path / "out"), lightness=50, resolution=3
    )
    assert (
        sum(
            line.startswith(("rgb,", "lab,"))
            for line in read_output_lines(tmp_path / "out")
        )
        == 18
    )


def test_fit_classifier_raises_without_valid_votes(spark):
    votes_df = spark.createDataFrame(
        [(256, 0, 0, "red")], "r int, g int, b int, word string"
    )
    with pytest.raises(ValueError, match="no usable votes"):
        fit_classifier(split_and_count_votes(votes_df, seed=1), "rgb")


@pytest.mark.parametrize(
    "query",
    [
        studies.colour_classifier_lab,
        studies.colour_confusion_matrix,
        studies.colour_model_export,
        stream_colour_scoring,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_exported_model_uses_builtin_stages_and_weights_reproduce_predictions(
    spark, folder, tmp_path
):
    label_weights = studies.run_colour_model_export(
        spark, folder, str(tmp_path / "model")
    )["words"]
    model = PipelineModel.load(str(tmp_path / "model"))
    assert all(type(stage).__module__.startswith("pyspark.") for stage in model.stages)
    for row in model.transform(
        spark.createDataFrame(RGB_GRID, "r int, g int, b int")
    ).collect():
        scores = {
            w["word"]: w["intercept"]
            + sum(w[f"weight_{axis}"] * row[f"lab_{axis}"] for axis in "lab")
            for w in label_weights
        }
        assert max(scores, key=scores.get) == row.predicted
