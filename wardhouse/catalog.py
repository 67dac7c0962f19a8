"""Registry of the built-in jobs and warehouse reports that the CLI looks up by name."""

from inspect import isfunction

from wardhouse.models import jobs as model_jobs
from wardhouse.plans import jobs as load_jobs
from wardhouse.quality import jobs as quality_jobs
from wardhouse.reports import (
    codes,
    combinations,
    readmissions,
    revenue,
    stays,
    summaries,
    volumes,
)
from wardhouse.reports import jobs as report_jobs
from wardhouse.sources import jobs as source_jobs
from wardhouse.streaming import jobs as stream_jobs

JOBS = {
    name: job
    for module in (
        source_jobs,
        load_jobs,
        quality_jobs,
        report_jobs,
        stream_jobs,
        model_jobs,
    )
    for name, job in vars(module).items()
    if isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
"""The public functions of the ``jobs`` modules. Each takes a SparkSession and an input directory."""

STAR_REPORTS = (
    volumes.monthly_encounters_star,
    volumes.encounters_by_demographics,
    volumes.calendar_slices,
    volumes.daily_activity,
    volumes.encounter_complexity,
    volumes.provider_productivity,
    revenue.revenue_by_specialty_star,
    revenue.revenue_rollup,
    revenue.monthly_trend,
    revenue.revenue_by_diagnosis,
    readmissions.readmission_rate_star,
    readmissions.readmissions_across_versions,
    readmissions.readmission_by_primary_diagnosis,
    readmissions.provider_outcomes,
    codes.primary_diagnosis_counts,
    codes.procedure_utilization,
    codes.procedure_timing,
    codes.provider_case_mix,
    combinations.diagnosis_procedure_pairs_star,
    combinations.top_procedures_per_diagnosis,
    stays.length_of_stay_summary,
    stays.department_utilization,
)

SUMMARY_REPORTS = (
    summaries.monthly_encounters_summary,
    summaries.revenue_by_specialty_summary,
    summaries.unique_patients_approx,
)

WAREHOUSE_REPORTS = {
    report.__name__: report for report in (*STAR_REPORTS, *SUMMARY_REPORTS)
}
"""Reports that depend only on a stored warehouse. Each takes the warehouse tables as its argument."""
