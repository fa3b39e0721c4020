"""Run a corpus job from the command line: `python -m wakeline.llm JOB DATA`."""

from wakeline.cli import main
from wakeline.llm.queries import JOBS

main(jobs={job.__name__: job for job in JOBS})
