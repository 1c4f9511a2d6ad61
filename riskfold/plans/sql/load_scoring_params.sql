-- The default model's parameter rows in position order.
SELECT position, feature, center, scale, weight, bias
FROM score_params WHERE model_id = 'm_v2' ORDER BY position
