"""DataFrame-to-DataFrame operators on directory entries, versions, snapshots and facts."""
