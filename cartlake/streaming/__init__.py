"""Streaming jobs. They are called like batch jobs and store their checkpoints and tables in `output_dir`.

By default, a job processes all available files and returns; see `runner.Pacing`. Rerunning it with the same
`output_dir` resumes from the checkpoint. Results are independent of batch boundaries, arrival order and restarts.
"""
