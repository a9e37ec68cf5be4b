"""Sales-lead funnel analytics on Apache Spark.

Operators (`leadlens.operators`) turn DataFrames of leads, CRM changes, ad
spend payloads and published reports into the report's sections; jobs
(`leadlens.plans.jobs`, `leadlens.plans.report_jobs`,
`leadlens.streaming.jobs`) read a folder of tables and run one of them;
`python -m leadlens list` shows every job.
"""
