"""Long-running jobs: the directory watcher and fact streams that track republished tables."""
