"""Measure the number of rows shuffled by Spark jobs."""

import uuid
from contextlib import contextmanager


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with each stage's shuffle write record count."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            counts.append(
                jvm_sc.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )
