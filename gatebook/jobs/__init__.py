"""Batch jobs: entry points that take paths, run operators and write the results.

Jobs are idempotent per run name. Rerunning a job under the same name, after an interruption or after success,
completes any remaining steps without duplicating writes.
"""
