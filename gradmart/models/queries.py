"""Run the models as queries over a directory of input tables. Models with a test split save an evaluation report."""

import logging

from pyspark.sql import DataFrame, SparkSession

from gradmart.models import (
    amounts,
    careers,
    categories,
    forecast,
    occupations,
    segments,
)
from gradmart.models.holdout import Predictions
from gradmart.session import shared_folder
from gradmart.sources.inputs import read_input, read_inputs
from gradmart.sources.tables import AppendTable, new_load_name

REPORTS_SETTING = "spark.gradmart.models.reportFolder"

_LOG = logging.getLogger(__name__)


def impute_missing_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict dollar pay for every advert to impute missing salaries, which appear as zeros."""
    inputs = read_inputs(spark, data_dir, "education_costs", "job_postings")
    return _save_report("pay", amounts.impute_missing_salaries(*inputs))


def estimate_missing_tuition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tuition for every cost row to impute missing values."""
    return _save_report(
        "tuition",
        amounts.estimate_missing_tuition(
            read_input(spark, data_dir, "education_costs")
        ),
    )


def classify_job_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for every advert to impute missing categories."""
    return _save_report(
        "category",
        categories.classify_job_category(read_input(spark, data_dir, "job_postings")),
    )


def segment_study_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster study cities into five cost segments by tuition, rent and living costs."""
    return segments.segment_study_cities(read_input(spark, data_dir, "education_costs"))


def forecast_weekly_adverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's advert counts for the latest four weeks, with forecasts based on earlier weeks."""
    return forecast.forecast_weekly_adverts(read_input(spark, data_dir, "job_postings"))


def group_titles_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct job title to its occupation and seniority."""
    return occupations.title_occupations(read_input(spark, data_dir, "job_postings"))


def occupation_pay_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median dollar pay per occupation and country."""
    return occupations.occupation_pay_by_country(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def program_career_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupations significantly associated with each subject, along with their lift."""
    return careers.program_career_paths(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def match_programs_to_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the payback period per country, program and degree from the pay of the associated careers."""
    return careers.match_programs_to_careers(
        *read_inputs(spark, data_dir, "education_costs", "job_postings")
    )


def _save_report(model_name: str, predictions: Predictions) -> DataFrame:
    """Append the evaluation report to a table named after the model, and return the predictions."""
    spark = predictions.rows.sparkSession
    report_dir = (
        spark.conf.get(REPORTS_SETTING, None) or f"{shared_folder(spark)}/model-reports"
    )
    reports = AppendTable(
        spark, f"{report_dir}/{model_name}", predictions.report.schema.toDDL()
    )
    load_name = new_load_name()
    reports.append(predictions.report, load_name)
    _LOG.info(
        "The %s model's report, kept in %s: %s",
        model_name,
        reports.path,
        reports.read([load_name]).first().asDict(),
    )
    return predictions.rows
