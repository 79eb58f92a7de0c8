from offerloom.cli import main
from offerloom.jobs import discover_jobs
from offerloom.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
