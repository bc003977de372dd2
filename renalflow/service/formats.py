"""JSON payload schemas for the scoring service."""

from typing import Literal, NamedTuple


class Field(NamedTuple):
    """A payload field's JSON key, data type and source column.

    `default` is sent when the value is null or not finite, and always if there is no column.
    """

    name: str
    kind: Literal["string", "int", "float", "time"]
    column: str | None
    default: str | int | None = None


# Field names, types, order and defaults for the service's static upload.
STATIC_FORMAT = (
    Field("patient_uuid", "string", "patient_uuid", ""),
    Field("Timestamp", "time", "run_time"),
    Field("Bed_Name", "string", "bed_name", ""),
    Field("Gender", "int", "gender", 0),
    Field("Age", "int", "age", 0),
    Field("Height", "float", "height", 0),
    Field("DryWeight", "float", "dry_weight", 0),
    Field("WeightPostDialysis", "float", "weight_post_dialysis", 0),
    Field("WeightPreDialysis", "float", "weight_pre_dialysis", 0),
    Field("DeltaWeight", "float", "delta_weight", 0),
    Field("BPS", "int", "bps", 0),
    Field("BPD", "int", "bpd", 0),
    Field("HR", "int", "hr", 0),
    Field("CREAT", "float", "creat", 0),
    Field("NaConcentration", "float", "na_concentration", 0),
    Field("KConcentration", "float", "k_concentration", 0),
    Field("ClConcentration", "float", "cl_concentration", 0),
    Field("HGB", "float", "hgb", 0),
    Field("HBA1C", "float", "hba1c", 0),
    Field("X_ray_Image", "string", None, "N/A"),
    Field("ARBs_C09CA", "int", "arbs_c09ca", 0),
    Field("BetaBlocker_C07AG", "int", "betablocker_c07ag", 0),
    Field("CalciumChannelBlocker_C08CA", "int", "calciumchannelblocker_c08ca", 0),
    Field("Diuretics_C03CA", "int", "diuretics_c03ca", 0),
    Field("Insulin_A10AB", "int", "insulin_a10ab", 0),
    Field("Nitrates_C01DA", "int", "nitrates_c01da", 0),
    Field("CA", "float", "ca", 0),
)

# Fields of the service's monitor request. 'Dialysisate' is the service's own spelling.
MONITOR_FORMAT = (
    Field("patient_uuid", "string", "patient_uuid"),
    Field("Bed_Name", "string", "bed_name"),
    Field("TransferTime", "time", "transfer_time"),
    Field("Start_Time", "time", "start_time"),
    Field("End_Time", "time", "end_time"),
    Field("BPS", "int", "bps", 0),
    Field("BPD", "int", "bpd", 0),
    Field("Pulse", "int", "pulse", 0),
    Field("HR", "float", "hr", 0),
    Field("DryWeight", "float", "dry_weight", 0),
    Field("ArterialBloodFlow", "float", "arterial_blood_flow", 0),
    Field("ArterialPressure", "float", None),
    Field("BiBagConductivity", "float", None),
    Field("BiBagTemperature", "float", None),
    Field("BicarbonateAdjustment", "float", None),
    Field("BloodFlowRate", "float", None),
    Field("BloodTemperature", "float", "blood_temperature"),
    Field("CyclicPressureHoldingTest", "float", None),
    Field("DialysateConductivity", "float", "dialysate_conductivity"),
    Field("DialysateTemperature", "float", "dialysate_temperature"),
    Field("DialysisateFlowRate", "float", "dialysisate_flow_rate", 0),
    Field("HeparinAccumulatedBolusVolume", "float", None, 0),
    Field("HeparinAccumulatedVolume", "float", None, 0),
    Field("HeparinDeliveryRate", "float", "heparin_delivery_rate", 0),
    Field("TargetArterialBloodFlow", "float", "target_arterial_blood_flow", 0),
    Field("TargetSodium", "float", "target_sodium"),
    Field("TargetUF", "float", "target_uf", 0),
    Field("TMP", "float", "tmp", 0),
    Field("TotalUF", "float", "total_uf", 0),
    Field("UFRate", "float", "uf_rate", 0),
    Field("VenousPressure", "float", "venous_pressure", 0),
)
