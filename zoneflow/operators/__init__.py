"""DataFrame building blocks shared by the jobs: conforming, counting, dimension joins,
statistics, polygon moments and nearest neighbours."""
