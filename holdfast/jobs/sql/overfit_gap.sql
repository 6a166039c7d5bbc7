WITH measured AS {{split_quality}}
SELECT model_name, train.roc_auc AS train_auc, test.roc_auc AS test_auc, train.accuracy - test.accuracy AS accuracy_gap,
       train.f1 - test.f1 AS f1_gap, train_auc - test_auc AS auc_gap, coalesce(round(auc_gap, 4) > 0.05, false) AS is_overfit
FROM measured train JOIN measured test USING (model_name)
WHERE train.split_name = 'train' AND test.split_name = 'test'
