-- Weights without their tares, and the weight lost.
SELECT hdid, hddate, dryweight AS dry_weight,
       preweight - coalesce(clothweight, 0) - coalesce(wchairweight, 0) AS weight_pre_dialysis,
       postweight - coalesce(clothweight2, 0) - coalesce(wchairweight2, 0) AS weight_post_dialysis,
       weight_pre_dialysis - weight_post_dialysis AS delta_weight
FROM hd_weights
