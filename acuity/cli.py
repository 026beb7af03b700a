"""Command line: run a batch job or a single query over one extract.

    spark-submit --py-files acuity.zip acuity/cli.py severity --root URI --out URI
    spark-submit --py-files acuity.zip acuity/cli.py topics   --root URI --out URI [--stopwords FILE]
    spark-submit --py-files acuity.zip acuity/cli.py logistic --root URI --out URI --topics URI [--severity URI]
    spark-submit --py-files acuity.zip acuity/cli.py svm      --root URI --out URI --topics URI [--severity URI]
    spark-submit --py-files acuity.zip acuity/cli.py load     --root CSV_URI --out URI
    spark-submit --py-files acuity.zip acuity/cli.py export   --root SEVERITY_URI --out URI
    spark-submit --py-files acuity.zip acuity/cli.py query NAME --root URI --out URI

``--format csv`` reads the source tables of a job from CSV files.
"""

from __future__ import annotations

import argparse

from acuity import queries
from acuity.plans import jobs
from acuity.plans.text import DEFAULT_STOPWORDS, load_stopwords
from acuity.session import build_session
from acuity.sources.sinks import write_table


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="acuity")
    p.add_argument("job", choices=["severity", "topics", "logistic", "svm", "load", "export", "query"])
    p.add_argument("name", nargs="?")
    p.add_argument("--root", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--topics", help="output folder of the topics job")
    p.add_argument("--severity", help="output folder of the severity job")
    p.add_argument("--stopwords", help="text file with one stop word a line")
    p.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    a = p.parse_args(argv)
    if a.job in ("logistic", "svm") and not a.topics:
        p.error(f"{a.job} needs --topics")
    if a.job == "query" and not a.name:
        p.error("query needs a name")
    spark = build_session(app=f"acuity-{a.job}")
    if a.job == "severity":
        report = jobs.severity_run(spark, a.root, a.out, a.format)
    elif a.job == "topics":
        words = load_stopwords(spark, a.stopwords) if a.stopwords else DEFAULT_STOPWORDS
        report = jobs.topic_model_run(spark, a.root, a.out, a.format, words)
    elif a.job == "logistic":
        report = jobs.logistic_mortality_run(spark, a.root, a.out, a.topics, a.severity, a.format)
    elif a.job == "svm":
        report = jobs.svm_mortality_run(spark, a.root, a.out, a.topics, a.severity, a.format)
    elif a.job == "load":
        report = jobs.csv_load_run(spark, a.root, a.out)
    elif a.job == "export":
        report = jobs.csv_export_run(spark, a.root, a.out)
    else:
        df = getattr(queries, a.name)(spark, a.root)
        write_table(df, a.out)
        report = spark.read.parquet(a.out).groupBy().count()
    print(jobs.describe(report))


if __name__ == "__main__":
    main()
