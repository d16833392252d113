"""Entry point for the scheduled weekly briefing job."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyworks.plans.briefings import narratives
from tallyworks.plans.influencers.jobs import influencer_roi_ranking
from tallyworks.plans.retail.jobs import sales_business_report
from tallyworks.plans.reviews.jobs import review_sentiment_report
from tallyworks.sources import files
from tallyworks.sources.language_model import LanguageModel, get_configured_model
from tallyworks.sources.outputs import OutputFolder
from tallyworks.sources.workspace import run_concurrently


def weekly_narrative_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: LanguageModel | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Refresh the sales, review and influencer reports, and generate a briefing for each.

    Metrics are all-time totals because reviews have no date, and each briefing states this scope. Briefings
    are written as a table and as Markdown files for the week of `run_date` (today by default).
    Falls back to a text template if no model is passed or configured in the session.
    """
    folder = OutputFolder.for_data(spark, data_dir, output_dir)
    report_jobs = (
        sales_business_report,
        review_sentiment_report,
        influencer_roi_ranking,
    )
    reports = run_concurrently(
        spark, *(partial(job, spark, data_dir, folder.root) for job in report_jobs)
    )
    briefings = narratives.generate_briefings(
        narratives.briefing_figures(*reports), model or get_configured_model(spark)
    )

    report_date = run_date or date.today()
    week_start = report_date - timedelta(days=report_date.weekday())
    saved = folder.write_period(
        "weekly_briefings",
        briefings.withColumn("week", lit(week_start)),
        "week",
        week_start,
    )
    for topic, narrative in saved.select("topic", "narrative").take(len(report_jobs)):
        files.write_text(
            spark, folder.path(f"briefings/{week_start}-{topic}.md"), narrative
        )
    return saved.drop("week")
