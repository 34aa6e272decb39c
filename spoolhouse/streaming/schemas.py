"""Schemas for the input files from the shop and accounting systems."""

SCANS_SCHEMA = """
    Id bigint, PartId bigint, StationName string, TrackingStatus string, LaborMinutes double,
    ScannedDT string, CommittedDt timestamp_ntz
"""

LANDED_PARTS_SCHEMA = """
    Id bigint, ProjectId bigint, ModelId bigint, AssemblyId bigint, CADPartType string,
    Description string, MaterialGroup string, OutsideDiameter double, PartMaterialThickness double,
    RequiredDT string, ModifiedDt timestamp_ntz, RowVersion bigint, BinCode string,
    ingested_at timestamp_ntz
"""

CHANGES_SCHEMA = """
    capture_instance string, start_lsn binary, end_lsn binary, seqval binary, operation int,
    update_mask binary, commit_time timestamp_ntz, RecordId bigint, JobNo string, CostCode string,
    DocStatus string, AmountCents bigint, Units double, PostedDt timestamp_ntz, Memo string
"""
