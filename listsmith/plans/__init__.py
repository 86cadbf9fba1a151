"""Multi-step jobs: the two audience builds, snapshots, exports, reports and audits."""
